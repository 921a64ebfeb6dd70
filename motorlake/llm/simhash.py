"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002) and pigeonhole blocks (Manku et al., 2007).

Fingerprints are split into blocks. Two that differ in at most d bits differ in at most d blocks, so they match in a
join on some combination of the other blocks, after which their Hamming distance is verified. Exact duplicates share a
fingerprint and are searched only once. Oversized buckets use a linear-time method, so no bucket yields too many pairs.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from motorlake.llm.batches import chunks, encode_utf8
from motorlake.llm.corpus import document_join_key
from motorlake.operators.components import connected_components
from motorlake.operators.joins import splittable_join
from motorlake.session import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Blocks per join key: 38 bits at distance 2, so chance collisions are rare even among billions of fingerprints.
BLOCKS_PER_KEY = 3
MAX_HAMMING_DISTANCE = 4


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text: a bit is set if it is set in the XXH64 of more than half of its shingles.

    Letters A to Z are lower-cased, and repeated shingles count each time. A text shorter than ``shingle_words`` is
    treated as one shingle. A null text or a text without words hashes to 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _simhash(text, shingle_words)
            for chunk in chunks(texts)
            for text in encode_utf8(chunk)
        )
        return pa.array(np.frombuffer(digests, "<i8"))

    return simhash(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates and null ids.

    Fingerprints within ``max_distance`` bits are connected, and ``component_id`` is the smallest id in the connected
    component. It is null only if every id in the group is null. Texts without words form one group.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the one with the smallest id, nulls last.

    Ties on id are broken by the hash of the text and then by the other columns.
    """
    canonical_keys = (
        _assign_groups(docs, shingle_words, max_distance)
        .filter("identity = leader")
        .select("identity")
        .distinct()
    )
    dedup_window = Window.partitionBy("identity").orderBy(
        to_json(col("row").dropFields("text"))
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), document_join_key().alias("identity")
    )
    deduplicated = keyed_docs.withColumn(
        "copy", row_number().over(dedup_window)
    ).filter("copy = 1")
    return deduplicated.join(canonical_keys, "identity").select("row.*")


def near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 32
) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) that give the same components as all pairs within ``max_distance``.

    The input fingerprints must be distinct. Buckets of up to ``max_bucket_size`` members are self-joined. Members of
    larger buckets are connected through their midpoints instead, so that parameter affects only performance.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_HAMMING_DISTANCE}, not {max_distance}"
        )
    left, right = col("fingerprint"), col("other")
    with_masks = fingerprints.select(
        left, explode(_bitmask_literals(_bucket_key_masks(max_distance))).alias("mask")
    )
    bucketed = with_masks.select(
        left, xxhash64("mask", left.bitwiseAND(col("mask"))).alias("bucket")
    )
    bucket_sizes = bucketed.groupBy("bucket").count().filter("count > 1")
    candidates = materialize(
        splittable_join(bucketed, bucket_sizes, "bucket"), "simhash-buckets"
    )

    small_buckets = candidates.filter(col("count") <= max_bucket_size)
    pairs = small_buckets.join(
        small_buckets.select("bucket", left.alias("other")), "bucket"
    ).filter(left > right)
    verified_pairs = pairs.filter(
        bit_count(left.bitwiseXOR(right)) <= max_distance
    ).select(left, right)
    large_bucket_members = (
        candidates.filter(col("count") > max_bucket_size).select(left).distinct()
    )
    return verified_pairs.unionByName(
        _edges_via_midpoints(large_bucket_members, max_distance)
    )


def _edges_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect near-duplicate fingerprints through shared midpoints, avoiding a quadratic self-join.

    Two fingerprints are within ``max_distance`` if and only if some midpoint lies within half that distance of each,
    rounded down for one (the inner radius) and up for the other (the outer radius). Every fingerprint around a midpoint
    is therefore close to the smallest one within the inner radius, and needs only that edge. Window partitions are
    bounded by the number of bit flips within the outer radius: 65 at distance 2.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for size in range(outer_radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), size)
    ]
    with_flips = fingerprints.withColumn("flip", explode(_bitmask_literals(flip_masks)))
    midpoint_window = Window.partitionBy(col("fingerprint").bitwiseXOR(col("flip")))
    min_fingerprint = F.min(
        when(bit_count("flip") <= inner_radius, col("fingerprint"))
    ).over(midpoint_window)
    return with_flips.select("fingerprint", min_fingerprint.alias("other")).filter(
        "fingerprint != other"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's join key (``identity``), ``fingerprint`` and its group's canonical join key (``leader``)."""
    fingerprints = docs.select(
        document_join_key().alias("identity"),
        fingerprint(col("text"), shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    nulls_last_key = struct(isnull("identity.doc_id").alias("unnamed"), "identity")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first")),
        "distinct-fingerprints",
    )

    components = connected_components(
        near_duplicate_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    component_min_keys = (
        components.join(distinct_fingerprints, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("linked_first"))
    )
    with_min_keys = distinct_fingerprints.join(
        splittable_join(components, component_min_keys, "component"),
        "fingerprint",
        "left",
    )
    canonical_key = coalesce("linked_first", "first")["identity"].alias("leader")
    return splittable_join(
        fingerprints, with_min_keys.select("fingerprint", canonical_key), "fingerprint"
    )


def _bucket_key_masks(max_distance: int) -> list[int]:
    """Return a bitmask for every combination of blocks on which two near-duplicate fingerprints may match."""
    num_blocks = max_distance + BLOCKS_PER_KEY
    block_masks = [
        (1 << FINGERPRINT_BITS * (block + 1) // num_blocks)
        - (1 << FINGERPRINT_BITS * block // num_blocks)
        for block in range(num_blocks)
    ]
    return [sum(key_blocks) for key_blocks in combinations(block_masks, BLOCKS_PER_KEY)]


def _bitmask_literals(masks: list[int]) -> Column:
    return lit(np.array(masks, np.uint64).view(np.int64))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()
