"""Entity resolution: match records of the same person or product and merge them into golden records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    least,
    length,
    lit,
    lower,
    max_by,
    pmod,
    posexplode,
    sort_array,
    substring,
    trim,
    when,
    xxhash64,
)

from feedmend.functions.text import extract_digits
from feedmend.operators.components import connected_components
from feedmend.operators.joins import lookup
from feedmend.operators.similarity import LARGE_BLOCK_THRESHOLD, find_similar_text_pairs
from feedmend.vocabularies import UNKNOWN

PHONE_DIGITS = 10
NUM_SALT_BUCKETS = 128


def _is_populated(text: Column) -> Column:
    return ~text.isin("", UNKNOWN)


def _build_identity_edges(customers: DataFrame) -> DataFrame:
    """Link each record to the first record with the same id, email or phone, with one edge per record and shared key."""
    email = lower(trim("email"))
    digits = extract_digits(col("phone"))
    identifiers = array(
        "customer_id",
        when(email != "", email),
        when(
            length(digits) >= PHONE_DIGITS,
            substring(digits, -PHONE_DIGITS, PHONE_DIGITS),
        ),
    )
    keys = customers.select(
        col("customer_record_id").alias("a"),
        posexplode(identifiers).alias("kind", "key"),
    )
    keys = keys.filter(col("key").isNotNull())
    key_stats = keys.groupBy("kind", "key").agg(
        F.min("a").alias("b"), count("*").alias("records")
    )
    return lookup(
        keys, key_stats.filter(col("records") > 1), ["kind", "key"], "inner"
    ).select("a", "b")


def _with_person_id(customers: DataFrame, components: DataFrame) -> DataFrame:
    labelled = customers.join(
        components.toDF("customer_record_id", "person"), "customer_record_id", "left"
    )
    return labelled.withColumn("person", coalesce("person", "customer_record_id"))


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster records that are transitively connected by a shared id, email or phone.

    Adds ``cluster_id`` (the lowest record id in the cluster) and ``cluster_size``.
    """
    components = connected_components(_build_identity_edges(customers))
    clusters = components.groupBy(col("component").alias("person")).agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    singleton_defaults = {
        "cluster_id": coalesce("cluster_id", "customer_record_id"),
        "cluster_size": coalesce("cluster_size", lit(1)),
    }
    return (
        lookup(_with_person_id(customers, components), clusters, ["person"])
        .withColumns(singleton_defaults)
        .drop("person")
    )


def _latest_valid_value(name: str, is_valid: Column, record_id_column: str) -> Column:
    """Return an aggregate for the column's value in the most recently loaded record where ``is_valid`` is true."""
    return max_by(name, when(is_valid, col(record_id_column))).alias(name)


def build_golden_customers(customers: DataFrame) -> DataFrame:
    """Build one golden record per cluster (see ``build_identity_clusters``) from each field's latest populated value."""
    record_id_column = "customer_record_id"
    text_columns = ("customer_name", "email", "phone", "status", "segment")
    return (
        _with_person_id(
            customers, connected_components(_build_identity_edges(customers))
        )
        .groupBy("person")
        .agg(
            F.min(record_id_column).alias("cluster_id"),
            count("*").alias("record_count"),
            sort_array(collect_set("customer_id")).alias("customer_ids"),
            *(
                _latest_valid_value(name, _is_populated(col(name)), record_id_column)
                for name in text_columns
            ),
            _latest_valid_value(
                "birth_date", col("birth_date").isNotNull(), record_id_column
            ),
            F.min("registration_date").alias("registration_date"),
        )
        .drop("person")
    )


def build_golden_products(products: DataFrame) -> DataFrame:
    """Build one golden record per product id, so that joins to products do not fan out.

    Each field takes its latest populated value. A price of 0 is a default and is treated as missing.
    """
    validity_conditions = {
        **{
            name: _is_populated(col(name))
            for name in ("product_name", "category", "brand")
        },
        "price": col("price") != 0,
        **{name: col(name).isNotNull() for name in ("stock_quantity", "is_active")},
    }
    return products.groupBy("product_id").agg(
        count("*").alias("record_count"),
        *(
            _latest_valid_value(name, condition, "product_record_id")
            for name, condition in validity_conditions.items()
        ),
        sort_array(collect_set("source_item_id_int")).alias("item_numbers"),
    )


def find_fuzzy_matches(
    customers: DataFrame, crowded_block_texts: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Find record pairs from different accounts with the same postal code and names within edit distance 2.

    Distinct names are matched first, then joined back to accounts and finally to records, so that
    duplicate records of an account add no matching cost unless they appear in the result.
    """
    is_matchable = _is_populated(col("customer_name")) & col(
        "address_postal_code"
    ).rlike("^[0-9]{5}")
    records = customers.filter(is_matchable).select(
        substring("address_postal_code", 1, 5).alias("block"),
        lower("customer_name").alias("text"),
        "customer_id",
        col("customer_record_id").alias("record_id"),
    )
    pairs = _find_similar_accounts(
        records.drop("record_id").distinct(), crowded_block_texts
    )
    for side in ("left", "right"):
        pairs = _join_pair_members(pairs, side, records, on=["text", "customer_id"])
    left_id = col("left_customer_id")
    right_id = col("right_customer_id")
    is_ordered = col("left_record_id") < col("right_record_id")
    return pairs.select(
        least("left_record_id", "right_record_id").alias("left_record_id"),
        greatest("left_record_id", "right_record_id").alias("right_record_id"),
        when(is_ordered, left_id).otherwise(right_id).alias("left_customer_id"),
        when(is_ordered, right_id).otherwise(left_id).alias("right_customer_id"),
        col("block").alias("zip5"),
        col("distance").alias("name_distance"),
    )


def _find_similar_accounts(accounts: DataFrame, crowded_block_texts: int) -> DataFrame:
    """Find account pairs with equal or similar names. The join is salted to reduce skew from common names."""
    shared_names = accounts.groupBy("block", "text").count().filter(col("count") > 1)
    name_pairs = find_similar_text_pairs(accounts, crowded_block_texts).union(
        shared_names.select("block", "text", "text", lit(0))
    )
    salted = accounts.withColumn(
        "salt", pmod(xxhash64("customer_id"), lit(NUM_SALT_BUCKETS))
    )
    pairs = _join_pair_members(name_pairs, "left", accounts, on=["text"])
    pairs = _join_pair_members(
        pairs, "right", salted.drop("customer_id").distinct(), on=["text"]
    )
    pairs = _join_pair_members(
        pairs.repartition("block", "right_text", "right_salt"),
        "right",
        salted,
        on=["text", "salt"],
    )
    left_id = col("left_customer_id")
    right_id = col("right_customer_id")
    return pairs.filter(
        when(col("distance") == 0, left_id < right_id).otherwise(left_id != right_id)
    )


def _join_pair_members(
    pairs: DataFrame, side: str, members: DataFrame, on: list[str]
) -> DataFrame:
    """Join one side of each pair to its members in the same block."""
    prefixed = members.withColumnsRenamed(
        {name: f"{side}_{name}" for name in members.columns if name != "block"}
    )
    return pairs.join(prefixed, ["block", *(f"{side}_{name}" for name in on)])
