"""Documents dealt into parts of bounded size, and fingerprints that several parts have in common.

Comparing every document with every other is replaced by two small exchanges: each part sends the distinct
fingerprints of its documents to buckets, one fingerprint to one bucket; each bucket tells every part which of its
fingerprints other parts have too. A fingerprint that a third of all documents contain is therefore sent once for each
part, not once for each document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text in a part: what one task holds at a time.
PART_BYTES = 3 << 20

#: Rows of fingerprints between parts and buckets. A bucket's number is what its fingerprints leave when divided by the
#: number of buckets, so only the quotients are sent, in as few bytes as they need.
SENT = "part int, bucket int, hashes binary, owners binary, runs binary"
SHARED = "part int, bucket int, hashes binary, owners binary, runs binary, counts binary"


def count_parts(docs: DataFrame, text: str, part_bytes: int = PART_BYTES) -> int:
    """Parts that hold about ``part_bytes`` of text each, and at least as many as shuffle partitions."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / part_bytes))


def _width(buckets: int) -> int:
    return 8 - (buckets.bit_length() - 1) // 8


def _pack(quotients: np.ndarray, width: int) -> bytes:
    return quotients.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(packed: bytes, width: int) -> np.ndarray:
    whole = np.zeros((len(packed) // width, 8), np.uint8)
    whole[:, :width] = np.frombuffer(packed, np.uint8).reshape(-1, width)
    return whole.view("<u8").ravel()


def _runs(values: np.ndarray) -> tuple[bytes, bytes]:
    """Each run of equal values once, and the runs' lengths."""
    begins = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[begins].tobytes(), np.diff(begins, append=len(values)).astype(np.int32).tobytes()


def _from_runs(values: list[bytes], runs: list[bytes]) -> np.ndarray:
    return np.repeat(np.frombuffer(b"".join(values), np.int64), np.frombuffer(b"".join(runs), np.int32))


#: Bytes of a shortened fingerprint's quotient.
SHORT = 4


def shorten(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Fingerprints whose quotients fit into ``SHORT`` bytes.

    A bucket gets about as many fingerprints as a part has, so one in some ten thousand equals another's by chance, however
    many documents there are. That is enough to tell what is surely not shared.
    """
    return hashes % np.uint64(buckets << 8 * SHORT)


def send(part: int, buckets: int, hashes: np.ndarray, owners: np.ndarray, width: int | None = None) -> pa.Table:
    """A part's distinct fingerprints by bucket. ``owners`` must be in order; each run of one owner is sent once.

    ``width``: ``SHORT`` for shortened fingerprints, here and in the functions below.
    """
    width = width or _width(buckets)
    bucket = (hashes % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    quotients, owners, bucket = hashes[order] // np.uint64(buckets), owners[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    rows = [(int(bucket[begin]), _pack(quotients[begin:end], width), *_runs(owners[begin:end]))
            for begin, end in zip(cuts, np.append(cuts[1:], len(bucket)))]
    columns = list(zip(*rows)) or [[], [], [], []]
    return pa.table([pa.array([part] * len(rows), pa.int32()), pa.array(columns[0], pa.int32()),
                     *(pa.array(c, pa.binary()) for c in columns[1:])], ["part", "bucket", "hashes", "owners", "runs"])


def shared_with_others(sent: DataFrame, buckets: int, width: int | None = None) -> DataFrame:
    """For each part, its fingerprints that other parts sent too, with the smallest owner and the number of parts.

    Numbers of parts above 255 are given as 255.
    """
    width = width or _width(buckets)

    def compare(table: pa.Table) -> pa.Table:
        hashes = [_unpack(x, width) for x in table["hashes"].to_pylist()]
        parts = np.repeat(table["part"].to_numpy(), [len(x) for x in hashes])
        owners = _from_runs(table["owners"].to_pylist(), table["runs"].to_pylist())
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes, kind="stable")
        hashes, parts, owners = hashes[order], parts[order], owners[order]
        begins = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        counts = np.diff(begins, append=len(hashes))
        owners = np.repeat(np.minimum.reduceat(owners, begins), counts)
        counts = np.repeat(np.minimum(counts, 255), counts).astype(np.uint8)
        shared = np.flatnonzero(counts > 1)
        shared = shared[np.lexsort((owners[shared], parts[shared]))]
        part = parts[shared]
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        rows = [(_pack(hashes[own], width), *_runs(owners[own]), counts[own].tobytes())
                for own in np.split(shared, cuts[1:]) if len(own)]
        columns = list(zip(*rows)) or [[], [], [], []]
        return pa.table([pa.array(part[cuts], pa.int32()), pa.array([table["bucket"][0].as_py()] * len(rows), pa.int32()),
                         *(pa.array(c, pa.binary()) for c in columns)], ["part", "bucket", "hashes", "owners", "runs", "counts"])

    return sent.groupBy("bucket").applyInArrow(compare, SHARED)


def unpack(shared: pa.Table, buckets: int, width: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints in order, their smallest owners and their numbers of parts."""
    hashes = [_unpack(x, width or _width(buckets)) * np.uint64(buckets) + np.uint64(bucket)
              for x, bucket in zip(shared["hashes"].to_pylist(), shared["bucket"].to_pylist())]
    hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
    owners = _from_runs(shared["owners"].to_pylist(), shared["runs"].to_pylist())
    counts = np.frombuffer(b"".join(shared["counts"].to_pylist()), np.uint8)
    order = np.argsort(hashes, kind="stable")
    return hashes[order], owners[order], counts[order]


def look_up(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is in the ordered ``table``, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys
