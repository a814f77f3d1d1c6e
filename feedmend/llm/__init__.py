"""Prepare a text corpus for language model training: filtering, deduplication, redaction and packing.

Nothing else in the library depends on this package.
"""

from feedmend.session import register_module_by_value

register_module_by_value(__name__)
