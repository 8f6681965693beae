"""Removing long byte strings that an earlier document already has.

Suffix-array dedup: in the order of suffixes, the longest match that a suffix has
at a smaller position is with the previous or the next suffix that stands at one.
Where this longest previous factor has ``length`` bytes or more, the bytes under
it go; the first document keeps its copy.

No machine sorts all suffixes.  Each window of ``length`` bytes has a smallest
hash among the short grams inside it, and equal windows have the same one.  The
texts are saved in packs, and three passes follow:

1. every pack sends the smallest grams of its windows, and learns which of them
   other documents have too; windows of all other grams have no match;
2. the remaining windows are dealt by their gram to buckets in which equal ones
   meet, neighbours with the same gram travelling as one string, and each bucket
   sorts its suffixes and finds those with a previous factor that is long enough;
3. the packs get the spans back and drop them.

Of strings that documents of one pack share, the pack sends one copy, so a passage
that very many documents hold is combined before it moves.

Texts are compared as UTF-8 bytes, null as the empty text.  Shorter ones than a
window stay whole.  Rows with the same doc_id never shorten each other; rows
without one come last.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import saved, utf8

GRAM = 16
PACK_BYTES = 1 << 21
# Text for each bucket of grams, and of windows.
GRAM_BUCKET_BYTES, WINDOW_BUCKET_BYTES = 1 << 24, 1 << 22
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_SHIFT = np.uint64(32)


def _pack(*parts: object) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(parts, protocol=5))


def _unpack(packed: bytes) -> tuple:
    return pickle.loads(zstandard.ZstdDecompressor().decompress(packed))


def _eights(raw: bytes) -> np.ndarray:
    """The eight bytes from every position of ``raw`` as one number."""
    return np.ndarray((len(raw) - 7,), "<u8", raw, strides=(1,))


def _offsets(length: int) -> list[int]:
    """Where to read eight bytes so that they cover ``length`` bytes."""
    return [*range(0, length - 8, 8), length - 8]


def _hashes(eights: np.ndarray, at: np.ndarray | slice, size: int, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position."""
    total = np.full(size, np.uint64(length))
    for k, offset in enumerate(_offsets(length)):
        total ^= eights[at + offset] if isinstance(at, np.ndarray) else eights[offset:offset + size]
        total *= _ODD[k % 4]
        total ^= total >> _SHIFT
    return total


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` neighbours from each position on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def cut_runs(raw: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one smallest gram: (first window, windows, document, gram)."""
    none = np.zeros(0, np.int64)
    size = len(raw) - length + 1
    if size <= 0:
        return none, none, none, none.astype(np.uint64)
    grams = _hashes(_eights(raw), slice(None), len(raw) - GRAM + 1, GRAM)
    least = _least_of(grams, length - GRAM + 1)
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    inside = owner[:size] == owner[length - 1:]
    at = np.flatnonzero(inside)
    if not len(at):
        return none, none, none, none.astype(np.uint64)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (least[at[1:]] != least[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]])
    first = np.flatnonzero(new)
    return at[first], np.diff(np.append(first, len(at))), owner[at[first]], least[at[first]]


def _fill_packs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (packed) with about ``PACK_BYTES`` of text each: (order, doc_id or None, bytes) by row."""
    held, size = [], 0
    for rows in batches:
        for place, missing, raw in zip(rows["place"].tolist(), rows["missing"].tolist(), rows["raw"]):
            held.append((place, None if missing else place, raw))
            size += len(raw)
            if size >= PACK_BYTES:
                yield pd.DataFrame({"packed": [_pack(held)]})
                held, size = [], 0
    if held:
        yield pd.DataFrame({"packed": [_pack(held)]})


def _open_pack(packed: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts of a pack as one string, where each ends, and their order."""
    rows, = _unpack(packed)
    return b"".join(r[2] for r in rows), np.cumsum([len(r[2]) for r in rows]), np.array([r[0] for r in rows], np.int64)


def _split(bucket: np.ndarray) -> list[np.ndarray]:
    """The positions of each value of ``bucket``, in its order."""
    if not len(bucket):
        return []
    by = np.argsort(bucket, kind="stable")
    return np.split(by, np.flatnonzero(np.diff(bucket[by])) + 1)


def _grams_by_bucket(gram: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    found = np.unique(gram)
    bucket = (found % np.uint64(buckets)).astype(np.int64)
    return [(int(bucket[p[0]]), found[p]) for p in _split(bucket)]


def _send_grams(length: int, buckets: int):
    """Rows (bucket, pack, packed) with the grams of each pack, and whether two of its own documents have them."""
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for pack, packed in zip(rows["pack"].tolist(), rows["packed"]):
                raw, ends, order = _open_pack(packed)
                _, _, owner, gram = cut_runs(raw, ends, length)
                by = np.lexsort((order[owner], gram))
                again = gram[by[1:]][(gram[by[1:]] == gram[by[:-1]]) & (order[owner[by[1:]]] != order[owner[by[:-1]]])]
                yield pd.DataFrame([{"bucket": b, "pack": pack, "packed": _pack(g, np.isin(g, again))}
                                    for b, g in _grams_by_bucket(gram, buckets)], columns=["bucket", "pack", "packed"])

    return send


def _shared_grams(rows: pd.DataFrame) -> pd.DataFrame:
    """For each pack of a bucket one bit a gram: whether another document has it."""
    sent = [_unpack(p) for p in rows["packed"]]
    _, at, packs = np.unique(np.concatenate([g for g, _ in sent]), return_inverse=True, return_counts=True)
    shared = packs > 1
    shared[at[np.concatenate([twice for _, twice in sent])]] = True
    bits = np.split(shared[at], np.cumsum([len(g) for g, _ in sent])[:-1])
    return pd.DataFrame({"pack": rows["pack"], "bucket": rows["bucket"], "bits": [np.packbits(b).tobytes() for b in bits]})


def _send_windows(length: int, gram_buckets: int, buckets: int):
    """Rows (bucket, packed) with the runs of each pack whose gram is shared."""
    def runs(pack: int, packed: bytes, replies: dict[int, bytes]) -> Iterator[dict]:
        raw, ends, order = _open_pack(packed)
        start, count, owner, gram = cut_runs(raw, ends, length)
        shared = [g[np.unpackbits(np.frombuffer(replies[b], np.uint8), count=len(g)).astype(bool)]
                  for b, g in _grams_by_bucket(gram, gram_buckets)]
        use = np.isin(gram, np.concatenate(shared)) if shared else np.zeros(0, bool)
        start, count, owner, gram = start[use], count[use], owner[use], gram[use]
        if not len(start):
            return
        place = start - (ends - np.diff(ends, prepend=0))[owner]
        # A run's first and last window cover it if it is short; equal ones then have the same mark.
        eights = _eights(raw)
        mark = (_hashes(eights, start, len(start), length) * _ODD[1]
                ^ _hashes(eights, start + count - 1, len(start), length) ^ count.astype(np.uint64))
        mark = np.where(count <= length, mark, np.arange(len(mark), dtype=np.uint64))
        _, same = np.unique(mark, return_inverse=True)
        earliest = np.full(same.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(earliest, same, order[owner])
        later = order[owner] > earliest[same]
        for part in _split((gram // np.uint64(gram_buckets) % np.uint64(buckets)).astype(np.int64)):
            known, sent = part[later[part]], part[~later[part]]
            a, b = start[sent].tolist(), (start[sent] + count[sent] + length - 1).tolist()
            yield {"bucket": int(gram[part[0]] // np.uint64(gram_buckets) % np.uint64(buckets)), "pack": pack, "packed": _pack(
                b"".join([raw[x:y] for x, y in zip(a, b)]), count[sent].astype(np.int32), place[sent].astype(np.int32),
                order[owner[sent]], owner[sent].astype(np.int32),
                owner[known].astype(np.int32), place[known].astype(np.int32), (place[known] + count[known] + length - 1).astype(np.int32))}

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for pack, packed, replies in zip(rows["pack"].tolist(), rows["packed"], rows["replies"]):
                found = {r["bucket"]: r["bits"] for r in (replies if replies is not None else [])}
                yield pd.DataFrame(list(runs(pack, packed, found)), columns=["bucket", "pack", "packed"])

    return send


def _with_company(hashed: np.ndarray) -> np.ndarray:
    """The places of ``hashed`` without most of those whose value stands there only once."""
    slot = (hashed >> np.uint64(62 - len(hashed).bit_length())).astype(np.int64)
    last = np.zeros(int(slot.max()) + 1, np.int32)
    last[slot] = np.arange(len(slot), dtype=np.int32)
    crowded = np.zeros(len(last), bool)
    crowded[slot[last[slot] != np.arange(len(slot))]] = True
    return np.flatnonzero(crowded[slot])


def earlier_matches(raw: bytes, at: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether the longest previous factor of the suffix at each position has ``length`` bytes or more.

    A suffix's place is the ``order`` of its document, counted from 0 among those at hand.  In suffix order, its longest match at a smaller
    place is with the previous or the next suffix that has one.  Suffixes are sorted by their first
    ``length`` bytes, as longer matches count no more; equal ones are sorted as one, and those without
    an equal hash match nothing and are left out.
    """
    found = np.zeros(len(at), bool)
    eights = _eights(raw)
    hashed = _hashes(eights, at, len(at), length)
    some = _with_company(hashed)
    some = some[np.argsort(hashed[some])]
    again = np.diff(hashed[some]) == 0
    again = np.append(again, False) | np.append(False, again) if len(some) else np.zeros(0, bool)
    some = some[again]
    if not len(some):
        return found
    first = np.append(True, np.diff(hashed[some]) != 0)
    same = np.flatnonzero(~first)
    if any((eights[at[some[same]] + o] != eights[at[some[same - 1]] + o]).any() for o in _offsets(length)):
        first[:] = True  # Two texts have one hash: sort every suffix by itself.
    columns = [eights[at[some[first]] + o].byteswap() for o in _offsets(length)]
    ranked = np.lexsort(columns[::-1])
    differs = np.zeros(len(ranked) - 1, bool)
    for column in columns:
        differs |= np.diff(column[ranked]) != 0
    stretch = np.empty(len(ranked), np.int64)
    stretch[ranked] = np.append(0, np.cumsum(differs))
    stretch = stretch[np.cumsum(first) - 1]
    suffixes = np.argsort(stretch)
    some, stretch = some[suffixes], stretch[suffixes]
    # Neighbours that share fewer bytes part the order; no smaller place is seen across such a border.
    step = int(order.max()) + 1
    falling, rising = (stretch[-1] - stretch) * step + order[some], stretch * step + order[some]
    previous_smaller = np.minimum.accumulate(falling) < falling
    next_smaller = np.minimum.accumulate(rising[::-1])[::-1] < rising
    found[some] = previous_smaller | next_smaller
    return found


def _match(length: int):
    """Rows (pack, spans) with what a bucket finds to remove."""
    def match(rows: pd.DataFrame) -> pd.DataFrame:
        parts = list(zip(*map(_unpack, rows["packed"])))
        raw = b"".join(parts[0])
        count, place, order, owner = (np.concatenate(p) for p in parts[1:5])
        pack = np.repeat(np.arange(len(rows)), [len(c) for c in parts[1]])
        found = [(np.repeat(np.arange(len(rows)), [len(k) for k in parts[5]]), *(np.concatenate(p) for p in parts[5:]))]
        if len(count):
            first = np.cumsum(count + np.int64(length - 1)) - count - (length - 1)
            run = np.repeat(np.arange(len(count)), count)
            step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
            gone = np.flatnonzero(earlier_matches(raw, first[run] + step, np.unique(order, return_inverse=True)[1][run], length))
            if len(gone):
                new = np.append(True, (np.diff(gone) > 1) | (np.diff(run[gone]) > 0))
                a, b = gone[new], gone[np.append(new[1:], True)]
                found.append((pack[run[a]], owner[run[a]], place[run[a]] + step[a], place[run[b]] + step[b] + length))
        pack, owner, start, end = (np.concatenate(p) for p in zip(*found))
        names = rows["pack"].to_numpy()
        return pd.DataFrame([{"pack": names[pack[p[0]]], "spans": _pack(owner[p].astype(np.int32), start[p].astype(np.int32), end[p].astype(np.int32))}
                             for p in _split(pack)], columns=["pack", "spans"])

    return match


def join_spans(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """The spans covered by any of these, touching ones joined, in order."""
    if not len(start):
        return []
    by = np.argsort(start, kind="stable")
    start, reach = start[by], np.maximum.accumulate(end[by])
    new = np.append(True, start[1:] > reach[:-1])
    return list(zip(start[new].tolist(), reach[np.append(new[1:], True)].tolist()))


def _remove(with_text: bool):
    """The documents of each pack without their spans."""
    def documents(packed: bytes, found: list[bytes]) -> Iterator[tuple]:
        owner, start, end = (np.concatenate(p) for p in zip((np.zeros(0, np.int32),) * 3, *map(_unpack, found)))
        by = np.argsort(owner, kind="stable")
        owner, start, end = owner[by], start[by], end[by]
        rows, = _unpack(packed)
        cuts = np.searchsorted(owner, np.arange(len(rows) + 1)).tolist()
        for (_, doc, raw), a, b in zip(rows, cuts, cuts[1:]):
            gone = join_spans(start[a:b], end[a:b])
            edges = [0, *[x for span in gone for x in span], len(raw)]
            kept = b"".join(raw[x:y] for x, y in zip(edges[::2], edges[1::2]))
            yield doc, len(raw), len(raw) - len(kept), len(gone), hashlib.sha256(kept).hexdigest(), kept if with_text else None

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for packed, found in zip(rows["packed"], rows["found"]):
                out = pd.DataFrame(list(documents(packed, list(found) if found is not None else [])),
                                   columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
                yield out.astype({"doc_id": "Int64"})

    return remove


def remove_repeats(docs: DataFrame, length: int = 50, with_text: bool = True) -> DataFrame:
    """For every row of ``docs`` (doc_id, text) what is left of its bytes, as ``kept``, and its figures.

    Without ``with_text`` the bytes stay behind, ``kept`` is null, and only their SHA-256 comes.
    """
    if length < GRAM + 8:
        raise ValueError(f"matches need at least {GRAM + 8} bytes")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    gram_buckets, buckets = (math.ceil(size / n) + 1 for n in (GRAM_BUCKET_BYTES, WINDOW_BUCKET_BYTES))
    rows = docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("place"), F.col("doc_id").isNull().alias("missing"), utf8("text").alias("raw"))
    packs = saved(rows.mapInPandas(_fill_packs, "packed binary").withColumn("pack", F.monotonically_increasing_id()))

    replies = (packs.mapInPandas(_send_grams(length, gram_buckets), "bucket long, pack long, packed binary")
               .groupBy("bucket").applyInPandas(_shared_grams, "pack long, bucket long, bits binary")
               .groupBy(F.col("pack").alias("p")).agg(F.collect_list(F.struct("bucket", "bits")).alias("replies")))
    spans = (packs.join(replies, F.col("pack") == F.col("p"), "left").select("pack", "packed", "replies")
             .mapInPandas(_send_windows(length, gram_buckets, buckets), "bucket long, pack long, packed binary")
             .groupBy("bucket").applyInPandas(_match(length), "pack long, spans binary")
             .groupBy(F.col("pack").alias("p")).agg(F.collect_list("spans").alias("found")))
    return packs.join(spans, F.col("pack") == F.col("p"), "left").select("packed", "found").mapInPandas(
        _remove(with_text), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
