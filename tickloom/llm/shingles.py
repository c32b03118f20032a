"""Word shingling and signature-based candidate generation for set similarity joins."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import is_run_start, sorted_distinct
from tickloom.llm.corpus import (
    join_decisions,
    select_texts_by_doc_id,
    get_shuffle_partitions,
    text_bytes,
)
from tickloom.llm.partenum import PartEnum
from tickloom.operators.lookups import join_lookup
from tickloom.scratch import materialize

Batches = Iterator[pa.RecordBatch]

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maximum number of signatures per bucket in the shared-signature filter.
_SIGNATURES_PER_BUCKET = 4_000_000
# Sentinel keys: a signature already known to be shared, and a marker for each time a set's signatures are emitted.
_KNOWN_SHARED, _DEALT = 0, 1


@dataclass(frozen=True)
class Candidates:
    """Candidates for a similarity join to verify. Each distinct set is keyed by ``set_id``, its smallest ``doc_id``."""

    members: DataFrame
    """``doc_id``, ``n_shingles`` and ``set_id`` of every document. Each empty set gets its own ``set_id``."""
    sets: DataFrame
    """``set_id`` and ``shingles`` of the sets that may be similar to another."""
    entries: DataFrame
    """``set_id``, ``n_shingles`` and ``signature``. Any two similar sets share at least one of these signatures."""


def hash_shingles(text: bytes, words: int) -> np.ndarray:
    """Return the sorted distinct hashes of all ``words``-word shingles. A shorter, non-empty text is one shingle."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)
    shingles = hashes[: max(len(hashes) - words, 0) + 1]
    for offset in range(1, min(words, len(hashes))):
        shingles = shingles * _MULTIPLIER + hashes[offset : offset + len(shingles)]
    return sorted_distinct(shingles)


def _hash_batch_shingles(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    return [hash_shingles(text.as_py(), words) for text in batch["text"]]


def _compute_set_digests(sets: list[np.ndarray]) -> np.ndarray:
    """Return the 128-bit digest of each set, split across two rows of 64-bit integers."""
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
        .reshape(-1, 2)
        .T.copy()
    )


def _profile_shingle_sets(batches: Batches, words: int, scheme: PartEnum) -> Batches:
    bands_type = pa.list_(pa.struct([("band", pa.int64()), ("needed", pa.int64())]))
    for batch in filter(len, batches):
        sets = _hash_batch_shingles(batch, words)
        sizes = list(map(len, sets))
        columns = [
            batch["doc_id"],
            pa.array(sizes),
            *_compute_set_digests(sets),
            pa.array(map(scheme.bands, sizes), bands_type),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_shingles", "digest", "digest_rest", "bands"]
        )


def _pack_signature_buckets(
    band: int, digests: np.ndarray, signatures: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack signatures into one row per bucket, storing the low 32 bits of each and the digest of its owning set.

    Two occurrences prove that a signature is shared. Further ones become ``_KNOWN_SHARED`` markers and are bucketed
    by owner, so a very common signature causes no skew. Each owner also emits a ``_DEALT`` marker, because other
    batches may contain duplicates of the set.
    """
    owners = np.append(np.repeat(digests, len(signatures) // len(digests)), digests)
    signature_order = np.argsort(signatures)
    excess_idx = signature_order[2:][
        signatures[signature_order[2:]] == signatures[signature_order[:-2]]
    ]
    bucket, keys = (signatures >> np.uint64(32)).astype(
        np.int64
    ) % buckets, signatures.astype(np.int32)
    bucket[excess_idx], keys[excess_idx] = owners[excess_idx] % buckets, _KNOWN_SHARED
    keys[keys == _DEALT] = _KNOWN_SHARED
    bucket, keys = np.append(bucket, digests % buckets), np.append(
        keys, np.full(len(digests), _DEALT, np.int32)
    )
    order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
    starts = np.flatnonzero(is_run_start(bucket[order]))
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    list_arrays = [
        pa.ListArray.from_arrays(offsets, pa.array(values[order]))
        for values in (keys, owners)
    ]
    columns = [np.full(len(starts), band), bucket[order[starts]], *list_arrays]
    return pa.record_batch(columns, ["band", "bucket", "keys", "owners"])


def _partition_signatures(
    batches: Batches, words: int, scheme: PartEnum, buckets: dict[int, int]
) -> Batches:
    for batch in filter(len, batches):
        sets = _hash_batch_shingles(batch, words)
        sets_by_band = defaultdict(dict)
        for digest, shingles in zip(_compute_set_digests(sets)[0].tolist(), sets):
            for band, _ in scheme.bands(len(shingles)):
                sets_by_band[band][digest] = shingles
        for band, band_sets in sets_by_band.items():
            signatures = np.concatenate(
                [scheme.signatures(shingles, band) for shingles in band_sets.values()]
            )
            yield _pack_signature_buckets(
                band, np.array(list(band_sets)), signatures, buckets[band]
            )


def _find_shared_signature_owners(bucket: pa.Table) -> pa.Table:
    """Return the owner of each signature in a bucket that another set shares, and of each ``_DEALT`` marker."""
    keys, owners = (
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in ("keys", "owners")
    )
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    starts = np.flatnonzero(is_run_start(keys))
    is_shared = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    is_shared = np.repeat(is_shared, np.diff(starts, append=len(keys))) | (
        keys == _KNOWN_SHARED
    )
    is_counted = is_shared | (keys == _DEALT)
    band = np.full(is_counted.sum(), bucket["band"][0].as_py())
    return pa.table(
        {
            "digest": owners[is_counted],
            "band": band,
            "is_dealing": keys[is_counted] == _DEALT,
        }
    )


def _filter_by_shared_signatures(
    texts: DataFrame, band_thresholds: DataFrame, words: int, scheme: PartEnum
) -> DataFrame:
    """Filter ``band_thresholds`` to sets that share at least ``needed`` signatures with all other sets combined.

    This is the only step that shuffles the signatures of the whole corpus, and it packs them into arrays first.
    Sorting by id keeps the packing deterministic across task retries.
    """
    signature_counts = {
        band: n_sets * scheme.signatures_per_set(band)
        for band, n_sets in band_thresholds.groupBy("band").count().collect()
    }
    bucket_size = min(
        _SIGNATURES_PER_BUCKET,
        sum(signature_counts.values()) / (4 * get_shuffle_partitions(texts)),
    )
    buckets = {
        band: math.ceil(count / bucket_size) for band, count in signature_counts.items()
    }
    partition_fn = partial(
        _partition_signatures, words=words, scheme=scheme, buckets=buckets
    )
    packed = texts.sortWithinPartitions("doc_id").mapInArrow(
        partition_fn, "band long, bucket long, keys array<int>, owners array<long>"
    )
    owners = packed.groupBy("band", "bucket").applyInArrow(
        _find_shared_signature_owners, "digest long, band long, is_dealing boolean"
    )
    shared_per_copy = F.count_if(~F.col("is_dealing")) / F.count_if("is_dealing")
    shared_counts = owners.groupBy("digest", "band").agg(
        shared_per_copy.alias("shared")
    )
    return (
        band_thresholds.filter("doc_id = set_id")
        .join(shared_counts, ["digest", "band"])
        .filter("shared >= needed")
    )


def _compute_signatures(batches: Batches, words: int, scheme: PartEnum) -> Batches:
    band_type = pa.struct(
        [
            ("band", pa.int64()),
            ("needed", pa.int64()),
            ("signatures", pa.list_(pa.int64())),
        ]
    )

    def compute_band_signatures(shingles: np.ndarray) -> list[tuple]:
        bands = scheme.bands(len(shingles))
        return [
            (band, min_shared, scheme.signatures(shingles, band).view(np.int64))
            for band, min_shared in bands
        ]

    for batch in filter(len, batches):
        sets = _hash_batch_shingles(batch, words)
        columns = {
            "set_id": batch["doc_id"],
            "n_shingles": list(map(len, sets)),
            "shingles": [shingles.tobytes() for shingles in sets],
            "bands": pa.array(map(compute_band_signatures, sets), pa.list_(band_type)),
        }
        yield pa.record_batch(columns)


def _select_rare_signatures(sets: DataFrame) -> DataFrame:
    """Return the shared signatures of each set, excluding its ``needed - 1`` most frequent (prefix filtering).

    Two similar sets both retain the rarest signature they share. Signatures of common passages are dropped, which
    prunes the candidate pairs that would match only on such a passage.
    """
    exploded = sets.select("set_id", "n_shingles", F.inline("bands")).withColumn(
        "signature", F.explode("signatures")
    )
    exploded = exploded.drop("signatures")
    shared = join_lookup(
        exploded,
        exploded.groupBy("signature").count().filter("count > 1"),
        ["signature"],
        only_known=True,
    )
    rank = F.row_number().over(
        Window.partitionBy("set_id", "band").orderBy(F.desc("count"), "signature")
    )
    return (
        shared.withColumn("rank", rank)
        .filter("rank >= needed")
        .select("set_id", "n_shingles", "signature")
    )


def find_candidates(docs: DataFrame, words: int, scheme: PartEnum) -> Candidates:
    """Deduplicate shingle sets, prune those that cannot match another, and compute signatures for the rest.

    The texts are scanned three times, which is cheaper than materializing all of their shingles once.
    """
    if words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = select_texts_by_doc_id(docs).select("doc_id", text_bytes())
    profile_schema = "doc_id long, n_shingles long, digest long, digest_rest long, bands array<struct<band long, needed long>>"
    profiles = materialize(
        texts.mapInArrow(
            partial(_profile_shingle_sets, words=words, scheme=scheme), profile_schema
        )
    )
    set_ids = (
        profiles.filter("n_shingles > 0")
        .groupBy("digest", "digest_rest")
        .agg(F.min("doc_id").alias("set_id"))
    )
    members = join_lookup(profiles, set_ids, ["digest", "digest_rest"]).withColumn(
        "set_id", F.coalesce("set_id", "doc_id")
    )
    members = materialize(members.drop("digest_rest"))

    candidates = _filter_by_shared_signatures(
        texts,
        members.select("doc_id", "set_id", "digest", F.inline("bands")),
        words,
        scheme,
    )
    with_signatures = join_decisions(
        texts, candidates.select("doc_id"), "left_semi"
    ).mapInArrow(
        partial(_compute_signatures, words=words, scheme=scheme),
        "set_id long, n_shingles long, shingles binary, "
        "bands array<struct<band long, needed long, signatures array<long>>>",
    )
    sets = materialize(with_signatures)
    return Candidates(
        members=members.select("doc_id", "n_shingles", "set_id"),
        sets=sets.select("set_id", "shingles"),
        entries=materialize(_select_rare_signatures(sets)),
    )
