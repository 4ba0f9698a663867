"""Remove passages that repeat earlier documents, by sorting suffixes.

A passage is any string of ``length`` bytes. Passages that are equal hold the
same least gram (the 16 bytes whose hash is least), so that gram decides which
task compares them. The steps are:

1. texts are dealt into parts; each part reports the least grams of its texts,
2. grams found in two or more texts are reported back,
3. each part sends the stretches around those grams,
4. the suffixes of all stretches around a gram are sorted, which puts equal
   passages side by side, and all but the earliest document's are reported back,
5. each part cuts the reported bytes out of its texts.

Suffixes whose first ``length`` bytes have a hash of their own repeat nothing and
are not sorted. What is taken for equal is verified byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.text import parts_for

LENGTH = 50
GRAM = 16
CHUNK = 1 << 20
# Text in one part, and how many tasks compare the suffixes of as much. Suffixes need the most
# memory, some hundred bytes for each passage around a shared gram.
PART_BYTES = 8 << 20
TASKS_PER_PART = 3
NO_ID = (1 << 63) - 1  # stands for a null id, which comes last

_SENT = np.dtype([("text_key", "<i8"), ("doc", "<i8"), ("start", "<u4"), ("size", "<u4"), ("gram", "<u4")])
_SPAN = np.dtype([("text_key", "<i8"), ("start", "<u4"), ("stop", "<u4")])


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 16 bytes from each position on."""
    words = data.astype(np.uint64)
    for size in (1, 2, 4):
        words = words[:-size] | words[size:] << np.uint64(8 * size)
    mixed = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(29) ^ words[8:]) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each window of ``width``, by joining ever wider windows."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches(texts: list[bytes], length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of passages with one least gram, as arrays ``text, start, passages, gram``."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    first = 0
    while first < len(texts):
        last, total = first + 1, sizes[first]
        while last < len(texts) and total + sizes[last] <= CHUNK:
            total += sizes[last]
            last += 1
        if total >= length:
            data = np.frombuffer(b"".join(texts[first:last]), dtype=np.uint8)
            ends = np.cumsum(sizes[first:last])
            least = _least(gram_hashes(data), length - GRAM + 1)
            owner = np.repeat(np.arange(last - first), sizes[first:last])[:len(least)]
            at = np.flatnonzero(np.arange(len(least)) + length <= ends[owner])
            if len(at):
                new = np.flatnonzero(np.r_[True, (least[at[1:]] != least[at[:-1]]) | (np.diff(at) != 1)])
                begin = at[new]
                text = owner[begin]
                yield (text + first, begin - (ends[text] - sizes[first:last][text]), np.diff(np.append(new, len(at))),
                       least[begin])
        first = last


class SuffixHashes:
    """Prefix polynomial hashes of a byte string, to compare its suffixes."""

    def __init__(self, data: np.ndarray, length: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        letters = rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        base = np.uint64(int(rng.integers(1 << 60)) * 8 + 3)
        self.length = length
        self.power = np.cumprod(np.full(len(data) + 1, base, dtype=np.uint64))
        self.sums = np.r_[np.uint64(0), np.cumsum(letters[data] * self.power[:-1])]

    def passages(self, starts: np.ndarray) -> np.ndarray:
        """Hash of the first ``length`` bytes of each suffix, wherever it starts."""
        return (self.sums[starts + self.length] - self.sums[starts]) * self.power[len(self.power) - 1 - starts]


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Order of suffixes by their first ``length`` bytes, eight at a time from the last to the first."""
    order = np.arange(len(starts))
    for place in (*range(length - 8, 0, -8), 0):
        word = np.zeros(len(starts), dtype=np.uint64)
        for i in range(place, place + 8):
            word = word << np.uint64(8) | data[starts + i]
        order = order[np.argsort(word[order], kind="stable")]
    return order


def earliest_owners(pieces: list[bytes], grams: np.ndarray, docs: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """For each passage of each distinct piece, the least document that holds it in any piece.

    ``grams`` are the low halves of the pieces' least gram hashes. A piece with a gram
    of its own shares no passage, and of the others only suffixes that share their
    passage's hash with another one are sorted.
    """
    sizes = np.array([len(p) for p in pieces], dtype=np.int64)
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    counts = sizes - length + 1
    owner = np.repeat(docs, counts)
    _, number, uses = np.unique(grams, return_inverse=True, return_counts=True)
    compared = np.flatnonzero(np.repeat(uses[number] > 1, counts))
    start = compared + np.repeat(np.arange(len(pieces)) * (length - 1), counts)[compared]
    seed = 1
    while len(compared):
        hashes = SuffixHashes(data, length, seed).passages(start)
        order = np.argsort(hashes)
        again = hashes[order[1:]] == hashes[order[:-1]]
        order = order[np.r_[False, again] | np.r_[again, False]]
        ranked = order[sort_suffixes(data, start[order], length)]
        same = hashes[ranked[1:]] == hashes[ranked[:-1]]
        a, b = (start[x[same]] for x in (ranked[:-1], ranked[1:]))
        if all((data[a + i] == data[b + i]).all() for i in range(length)):
            if len(ranked):
                first = np.flatnonzero(np.r_[True, ~same])
                ranked = compared[ranked]
                owner[ranked] = np.repeat(np.minimum.reduceat(owner[ranked], first), np.diff(np.append(first, len(ranked))))
            break
        seed += 1  # two hashes collided: sort again with others
    return np.split(owner, np.cumsum(counts)[:-1])


def _merge(spans: np.ndarray) -> np.ndarray:
    """Join spans of a text that overlap or touch."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["text_key"]))]
    # Ends run on within a text; texts are kept apart by their number.
    text = np.cumsum(np.r_[0, spans["text_key"][1:] != spans["text_key"][:-1]]).astype(np.int64) << 33
    reach = np.maximum.accumulate(text + spans["stop"])
    new = np.flatnonzero(np.r_[True, text[1:] + spans["start"][1:] > reach[:-1]])
    out = spans[new]
    out["stop"] = (reach[np.append(new[1:], len(spans)) - 1] - text[new]).astype(np.uint32)
    return out


def _unique_texts(frame: pd.DataFrame) -> pd.DataFrame:
    """One row per text, for its first document; ``rows`` counts the rows of that document."""
    first = frame.groupby("text_key")["doc"].transform("min")
    frame = frame[frame["doc"] == first]
    rows = frame.groupby("text_key")["rows"].sum()
    frame = frame.drop_duplicates("text_key")
    return frame.assign(rows=rows.loc[frame["text_key"]].to_numpy()).sort_values("doc", kind="stable")


def _cells(gram: np.ndarray, tasks: int) -> np.ndarray:
    """The comparing task of each gram in the high half, the gram's low half below."""
    return (gram >> np.uint64(32)) % np.uint64(tasks) << np.uint64(32) | gram & np.uint64(0xFFFFFFFF)


def _by_cell(cells: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Parts of an ascending array that go to one task."""
    task, start = np.unique(cells >> np.uint64(32), return_index=True)
    for t, a, b in zip(task.tolist(), start, np.append(start[1:], len(cells))):
        yield t, slice(a, b)


def _report_grams(tasks: int, length: int):
    def report(frame: pd.DataFrame) -> pd.DataFrame:
        part, frame = int(frame["part"].iloc[0]), _unique_texts(frame)
        found = [(_cells(g, tasks), t) for t, _, _, g in stretches([t.encode("utf-8", "replace") for t in frame["text"]], length)]
        if not found:
            return pd.DataFrame({"task": [], "part": [], "once": [], "several": []})
        cells, text = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((text, cells))
        cells, text = cells[order], text[order]
        head = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        tail = np.append(head[1:], len(cells)) - 1
        several, cells = text[head] != text[tail], cells[head]
        rows = [(t, part, cells[s][~several[s]].astype("<u4").tobytes(), cells[s][several[s]].astype("<u4").tobytes())
                for t, s in _by_cell(cells)]
        return pd.DataFrame(rows, columns=["task", "part", "once", "several"])

    return report


def _find_shared(frame: pd.DataFrame) -> pd.DataFrame:
    """Answer each part with those of its grams that two or more texts hold."""
    once, several = (np.frombuffer(b"".join(frame[c]), dtype="<u4") for c in ("once", "several"))
    _, number, counts = np.unique(np.concatenate([once, several]), return_inverse=True, return_counts=True)
    counts[number[len(once):]] = 2
    shared = counts[number[:len(once)]] > 1
    ends = np.cumsum(frame["once"].map(len).to_numpy() // once.itemsize)
    own = [once[a:b][shared[a:b]].tobytes() + s for a, b, s in zip(np.r_[0, ends[:-1]], ends, frame["several"])]
    return pd.DataFrame({"part": frame["part"], "task": frame["task"], "grams": own})


def _send_stretches(tasks: int, length: int):
    def send(frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        columns = ["task", "part", "heads", "bytes", "spans"]
        if not len(frame) or not len(answers):
            return pd.DataFrame(columns=columns)
        part, frame = int(frame["part"].iloc[0]), _unique_texts(frame)
        texts, keys, docs = [t.encode("utf-8", "replace") for t in frame["text"]], frame["text_key"].to_numpy(), frame["doc"].to_numpy()
        shared = np.sort(np.concatenate([np.frombuffer(g, dtype="<u4").astype(np.uint64) | np.uint64(t << 32)
                                         for t, g in zip(answers["task"], answers["grams"])]))
        first: dict[bytes, int] = {}
        heads, pieces, cells, spans = [], [], [], []
        for text, start, passages, gram in stretches(texts, length):
            cell = _cells(gram, tasks)
            wanted = shared[np.minimum(np.searchsorted(shared, cell), len(shared) - 1)] == cell
            for t, s, n, c in zip(*(x[wanted].tolist() for x in (text, start, passages, cell))):
                stop = s + n + length - 1
                piece = texts[t][s:stop]
                # Texts come in order of their documents, so whoever is first has the least id.
                if docs[first.setdefault(piece, t)] < docs[t]:
                    spans.append((keys[t], s, stop))
                else:
                    heads.append((keys[t], docs[t], s, stop - s, c & 0xFFFFFFFF))
                    pieces.append(piece)
                    cells.append(c)
        order = np.argsort(np.array(cells, dtype=np.uint64), kind="stable")
        heads, cells = np.array(heads, dtype=_SENT)[order], np.array(cells, dtype=np.uint64)[order]
        rows = [(t, part, heads[s].tobytes(), b"".join([pieces[i] for i in order[s]]), b"") for t, s in _by_cell(cells)]
        if spans:  # what the part settles by itself goes along with any row
            rows.append((rows[0][0] if rows else 0, part, b"", b"", _merge(np.array(spans, dtype=_SPAN)).tobytes()))
        return pd.DataFrame(rows, columns=columns)

    return send


def _repeated_spans(heads: np.ndarray, which: np.ndarray, docs: np.ndarray, owners: list[np.ndarray],
                    length: int) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the stretches ``heads`` that earlier documents hold, and the number of each span's stretch.

    ``which`` gives a stretch's distinct piece, ``docs`` and ``owners`` the first
    document of each piece and of each of its passages.
    """
    # A piece that came before is repeated whole. In its first document, runs of passages may be.
    later = heads["doc"] > docs[which]
    whole, first = np.flatnonzero(later), np.flatnonzero(~later)
    counts = np.array([len(o) for o in owners])
    piece = np.repeat(np.arange(len(owners)), counts)
    gone = np.concatenate(owners) < docs[piece]
    cut = ~gone[1:] | ~gone[:-1] | (piece[1:] != piece[:-1])
    begin, end = np.flatnonzero(gone & np.r_[True, cut]), np.flatnonzero(gone & np.r_[cut, True])
    low, high = (np.searchsorted(piece[begin], which[first], side=s) for s in ("left", "right"))
    runs = high - low
    run = np.arange(runs.sum()) + np.repeat(low - np.cumsum(runs) + runs, runs)
    head = (np.cumsum(counts) - counts)[piece[begin[run]]]
    of = np.concatenate([whole, np.repeat(first, runs)])
    spans = np.empty(len(of), dtype=_SPAN)
    spans["text_key"] = heads["text_key"][of]
    spans["start"] = heads["start"][of] + np.r_[np.zeros(len(whole), dtype=np.int64), begin[run] - head]
    spans["stop"] = heads["start"][of] + np.r_[heads["size"][whole].astype(np.int64), end[run] - head + length]
    return spans, of


def _find_repeats(length: int):
    def find(frame: pd.DataFrame) -> pd.DataFrame:
        heads = np.frombuffer(b"".join(frame["heads"]), dtype=_SENT)
        part = np.repeat(frame["part"].to_numpy(), [len(h) // _SENT.itemsize for h in frame["heads"]])
        data, place, number = b"".join(frame["bytes"]), 0, {}
        which = np.empty(len(heads), dtype=np.int64)
        for i, size in enumerate(heads["size"].tolist()):
            which[i] = number.setdefault(data[place:place + size], len(number))
            place += size
        found = [(p, s) for p, s in zip(frame["part"], frame["spans"]) if s]
        if number:
            docs = np.full(len(number), NO_ID, dtype=np.int64)
            np.minimum.at(docs, which, heads["doc"])
            grams = np.empty(len(number), dtype=np.uint32)
            grams[which] = heads["gram"]
            spans, of = _repeated_spans(heads, which, docs, earliest_owners(list(number), grams, docs, length), length)
            order = np.argsort(part[of], kind="stable")
            parts, first = np.unique(part[of[order]], return_index=True)
            found += [(p, _merge(s).tobytes()) for p, s in zip(parts, np.split(spans[order], first[1:]))]
        return pd.DataFrame(found, columns=["part", "spans"])

    return find


def _cut_out(frame: pd.DataFrame, repeats: pd.DataFrame) -> pd.DataFrame:
    rows = []
    if len(frame):
        spans = _merge(np.frombuffer(b"".join(repeats["spans"]), dtype=_SPAN))
        frame = _unique_texts(frame)
        begin, end = (np.searchsorted(spans["text_key"], frame["text_key"], side=s) for s in ("left", "right"))
        for text, doc, n, a, b in zip(frame["text"], frame["doc"], frame["rows"], begin, end):
            data, kept, done = text.encode("utf-8", "replace"), [], 0
            for start, stop in zip(spans["start"][a:b].tolist(), spans["stop"][a:b].tolist()):
                kept.append(data[done:start])
                done = stop
            kept = b"".join([*kept, data[done:]])
            rows += [(doc, len(data), len(data) - len(kept), b - a, kept)] * n
    return pd.DataFrame(rows, columns=["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Needs ``doc_id`` and ``text``. Texts are compared as UTF-8 bytes and as they
    came, not as what is left of them. Returns ``doc_id, n_bytes, n_removed,
    n_spans, kept``: the maximal removed runs and the remaining bytes. Null texts
    count as empty. Documents without an id come last and are not compared with
    each other; neither are rows with the same id. ``length`` is at least 16.
    """
    parts = parts_for(documents, PART_BYTES)
    tasks = TASKS_PER_PART * parts
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), text.alias("text"),
                            F.xxhash64(text).alias("text_key"))

    def once_a_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Copies of a text go on once for each batch, so that many copies don't meet in one task.
        for batch in batches:
            yield _unique_texts(batch)

    schema = "doc BIGINT, text STRING, text_key BIGINT, rows BIGINT, part BIGINT"
    texts = (rows.withColumns({"rows": F.lit(1).cast("long"), "part": F.pmod("text_key", F.lit(parts))})
             .mapInPandas(once_a_batch, schema).repartition("part"))
    grams = texts.groupBy("part").applyInPandas(_report_grams(tasks, length), "task BIGINT, part BIGINT, once BINARY, several BINARY")
    shared = grams.groupBy("task").applyInPandas(_find_shared, "part BIGINT, task BIGINT, grams BINARY")
    sent = texts.groupBy("part").cogroup(shared.groupBy("part")).applyInPandas(
        _send_stretches(tasks, length), "task BIGINT, part BIGINT, heads BINARY, bytes BINARY, spans BINARY")
    repeats = sent.groupBy("task").applyInPandas(_find_repeats(length), "part BIGINT, spans BINARY")
    firsts = texts.groupBy("part").cogroup(repeats.groupBy("part")).applyInPandas(
        _cut_out, "doc BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept BINARY")
    # A later copy of a whole text is removed whole, unless it is shorter than a passage.
    size = F.octet_length("text").cast("long")
    narrow = rows.select("doc", "text_key", size.alias("n_bytes"), F.when(size < length, F.col("text")).alias("short"))
    least = narrow.groupBy("text_key").agg(F.min("doc").alias("first"))
    copies = (narrow.join(least, "text_key").where("doc > first")
              .select("doc", "n_bytes", F.when(F.col("short").isNull(), F.col("n_bytes")).otherwise(0).alias("n_removed"),
                      F.when(F.col("short").isNull(), 1).otherwise(0).cast("long").alias("n_spans"),
                      F.coalesce("short", F.lit("")).cast("binary").alias("kept")))
    return firsts.unionByName(copies).select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
