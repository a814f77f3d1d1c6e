"""Brute-force reference implementations that compute expected results for the exact operators."""

import itertools
import re
from collections import Counter, defaultdict
from fractions import Fraction

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def quality_counts(text: str | None) -> dict:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def find_seed_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            luhn_sum = sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def remove_repeated_spans(
    texts: list[str | None], min_length: int, keep_first: bool
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text. ``texts`` must be in corpus order."""
    encoded = [(text or "").encode() for text in texts]
    occurrences_by_ngram = defaultdict(list)
    for doc_index, text in enumerate(encoded):
        for start in range(len(text) - min_length + 1):
            occurrences_by_ngram[text[start : start + min_length]].append(
                (doc_index, start)
            )
    removal_masks = [bytearray(len(text)) for text in encoded]
    for occurrences in occurrences_by_ngram.values():
        for doc_index, start in (
            occurrences[keep_first:] if len(occurrences) > 1 else ()
        ):
            removal_masks[doc_index][start : start + min_length] = b"x" * min_length
    return [
        (
            [run.span() for run in re.finditer(b"x+", mask)],
            bytes(byte for byte, removed in zip(text, mask) if not removed),
        )
        for text, mask in zip(encoded, removal_masks)
    ]


def shingles(text: str | None) -> set[tuple]:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {()}


def group_near_duplicates(rows: list[dict], threshold: str) -> list[tuple]:
    shingle_sets = {row["doc_id"]: shingles(row["text"]) for row in rows}
    min_jaccard = Fraction(threshold)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, left), (b, right) in itertools.combinations(shingle_sets.items(), 2):
        if (
            groups[a] is not groups[b]
            and (overlap := len(left & right))
            and overlap >= min_jaccard * len(left | right)
        ):
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    ids = sorted(row["doc_id"] for row in rows)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in ids
    ]


def strip_boilerplate(
    pages: list[tuple], ratio: float, min_pages: int
) -> list[str | None]:
    """Return the text of each (host, text) pair with its boilerplate lines removed."""

    def trim(line: str) -> str:
        return line.strip(" \t\x0b\x0c\r")

    distinct_pages = {page for page in pages if page[1] is not None}
    page_counts = Counter(host for host, _ in distinct_pages)
    line_counts = Counter(
        (host, line)
        for host, text in distinct_pages
        for line in set(map(trim, text.split("\n")))
        if line
    )
    boilerplate = {
        key
        for key, count in line_counts.items()
        if count >= min_pages and count / page_counts[key[0]] > ratio
    }
    return [
        text
        and "\n".join(
            line for line in text.split("\n") if (host, trim(line)) not in boilerplate
        )
        for host, text in pages
    ]
