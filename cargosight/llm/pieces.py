"""SentencePiece encoding and decoding of a corpus by the best-scoring sequence of pieces.

The best segmentation is a walk through a text whose score is the sum of its pieces' scores, found
by dynamic programming. A word is segmented once for all its occurrences in a batch. A giant document
is cut into chunks anywhere, and each chunk gives a matrix: its best score for each way to enter it
(how many bytes a piece from before still covers) and to leave it (how many bytes the last piece covers
beyond). Such matrices combine by adding and taking the maximum, which is associative. Once the best
way through all chunks is known, each chunk reads off its pieces on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargosight.llm.textblocks import Rolling, byte_codes, slices, text_bytes

#: Documents with more bytes are cut into chunks of this size.
GIANT, CHUNK = 1 << 16, 1 << 12
#: Pieces that are decoded at once, or those of one text.
DECODED = 1 << 19
_BLOCK = 1 << 19  # bytes segmented at once
_SLOTS = 20  # bits of a hash that find a piece
_NONE, _UNKNOWN = -1, -2


@dataclass(frozen=True)
class PieceModel:
    """Pieces as bytes, with a space where the model's files show a low bar."""

    data: np.ndarray
    offsets: np.ndarray
    scores: np.ndarray
    #: The piece that stands for each single byte.
    byte_ids: np.ndarray
    #: Pieces that can be matched in a text.
    usable: np.ndarray

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Read a ``.model`` file that can fall back to bytes."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = np.array([model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids])
        is_byte = np.array([model.is_byte(i) for i in ids])
        byte_ids = np.flatnonzero(is_byte)
        if len(byte_ids) != 256:
            raise ValueError(f"{path} has no piece for each byte")
        pieces = [b"" if special[i] else bytes([int(model.id_to_piece(i)[3:5], 16)]) if is_byte[i] else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        order = np.argsort([pieces[i][0] for i in byte_ids])
        return cls(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)]), np.array([model.get_score(i) for i in ids]),
                   byte_ids[order].astype(np.int32), ~special & ~is_byte)


class Segmenter:
    """Finds the best pieces of many byte sequences at once."""

    def __init__(self, model: PieceModel):
        self.model = model
        ids = np.flatnonzero(model.usable)
        size = np.diff(model.offsets)[ids]
        hashes = Rolling(byte_codes(model.data)).spans(model.offsets[ids], model.offsets[ids + 1])
        self.lengths = np.unique(size).tolist()
        self.longest = max(self.lengths[-1], 4)
        self.unknown = model.scores[ids].min() - 10
        self.tables = []
        left = np.arange(len(ids))
        while len(left):  # pieces whose slot is taken go to the next table
            shift = np.uint64(64 - _SLOTS * (len(self.tables) % 3 + 1))
            slot = (hashes[left] >> shift).astype(np.int64) & (1 << _SLOTS) - 1
            _, one = np.unique(slot, return_index=True)
            table = np.full(1 << _SLOTS, -1, np.int32)
            table[slot[one]] = left[one]
            self.tables.append((shift, table))
            left = np.delete(left, one)
        self.hashes, self.ids = np.r_[hashes, np.uint64(0)], np.r_[ids, _NONE].astype(np.int32)
        # Which hashes may begin a longer piece, by their first bits; a false one costs a lookup.
        self.begins = np.zeros(1 << _SLOTS + 2, bool)
        rolling = Rolling(byte_codes(model.data))
        for length in range(1, self.longest):
            longer = model.offsets[ids[size > length]]
            self.begins[(rolling.spans(longer, longer + length) >> np.uint64(62 - _SLOTS)).astype(np.int64)] = True
        self.apart = not any(b" " in bytes(model.data[model.offsets[i] : model.offsets[i + 1]]).lstrip(b" ") for i in ids)

    def _lookup(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(len(hashes), _NONE, np.int32)
        for shift, table in self.tables:
            found = table[(hashes >> shift).astype(np.int64) & (1 << _SLOTS) - 1]
            right = self.hashes[found] == hashes
            out[right] = self.ids[found[right]]
        return out

    def _edges(self, data: np.ndarray) -> dict[int, np.ndarray]:
        """For each length, the piece that starts at each position; for characters without one, unknown."""
        rolling, n, edges = Rolling(byte_codes(data)), len(data), {}
        at = np.arange(n)
        for length in range(1, self.longest + 1):
            at = at[at <= n - length]
            if length <= 4 or len(at):
                hashes = rolling.spans(at, at + length)
                edges[length] = np.full(n, _NONE, np.int32)
                edges[length][at] = self._lookup(hashes)
                at = at[self.begins[(hashes >> np.uint64(62 - _SLOTS)).astype(np.int64)]]
        width = np.where(data < 128, 1, np.where(data >= 240, 4, np.where(data >= 224, 3, np.where(data >= 192, 2, 0))))
        for length in range(1, 5):
            edges[length][(width == length) & (edges[length] == _NONE)] = _UNKNOWN
        return edges

    def forward(self, edges: dict[int, np.ndarray], starts: np.ndarray, ends: np.ndarray, enter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best scores and last pieces' lengths at each position of each sequence.

        Sequences may overlap or repeat, so that results have a row per sequence. A sequence starts
        ``enter`` bytes after its start; pieces may reach ``longest`` - 1 bytes beyond its end.
        """
        size = ends - starts
        width = int(size.max(initial=0)) + self.longest
        best, back = np.full((width, len(starts)), -np.inf), np.zeros((width, len(starts)), np.int8)
        best[enter, np.arange(len(starts))] = 0
        scores = np.r_[self.model.scores, self.unknown, -np.inf]  # the last two by the marks' negative numbers
        for step in range(int(size.max(initial=0))):
            own = np.flatnonzero((size > step) & (best[step] > -np.inf)) if step else np.flatnonzero((size > 0) & (enter == 0))
            here, at = best[step, own], starts[own] + step
            for length, pieces in edges.items():
                piece = pieces[at]
                some = np.flatnonzero(piece != _NONE)
                lane, score = own[some], here[some] + scores[piece[some]]
                better = score > best[step + length, lane]
                best[step + length, lane[better]] = score[better]
                back[step + length, lane[better]] = length
        return best, back

    def backward(self, edges: dict[int, np.ndarray], back: np.ndarray, starts: np.ndarray, enter: np.ndarray, leave: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sequence, position and piece of each step of the best walks, in order."""
        lane, at, found = np.arange(len(starts)), leave.copy(), []
        lane = lane[at > enter]
        while len(lane):
            length = back[at[lane], lane]
            at[lane] -= length
            piece = np.zeros(len(lane), np.int32)
            for size in np.unique(length):
                own = length == size
                piece[own] = edges[int(size)][starts[lane[own]] + at[lane[own]]]
            found.append((lane, at[lane], piece, length))
            lane = lane[at[lane] > enter[lane]]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        lane, at, piece, length = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((at, lane))
        lane, at, piece = lane[order], at[order], piece[order]
        times = np.where(piece == _UNKNOWN, length[order], 1).astype(np.int64)
        return np.repeat(lane, times), np.repeat(at, times) + _counting(times), np.repeat(piece, times)

    def _ids(self, data: np.ndarray, at: np.ndarray, piece: np.ndarray) -> np.ndarray:
        return np.where(piece == _UNKNOWN, self.model.byte_ids[data[np.minimum(at, len(data) - 1)]], piece).astype(np.int32)

    def segment(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of data[start:end] for each pair, one sequence after the other, and where each one's begin."""
        order = np.argsort(ends - starts, kind="stable")
        size = (ends - starts)[order]
        # Sequences done together differ in length by a factor of two at most, so that their table stays full.
        cuts = np.r_[np.searchsorted(np.cumsum(size), np.arange(_BLOCK, int(size.sum()) + _BLOCK, _BLOCK)), np.searchsorted(size, 2 ** np.arange(4, 32))]
        counts, parts = np.zeros(len(starts), np.int64), []
        for own in np.split(order, np.unique(cuts[cuts < len(order)])):
            size = (ends - starts)[own]
            at = np.cumsum(size) - size
            text = data[np.repeat(starts[own] - at, size) + np.arange(int(size.sum()))]
            edges, zero = self._edges(text), np.zeros(len(own), np.int64)
            # Sequences follow each other here; walks that leave one are not read back.
            _, back = self.forward(edges, at, at + size, zero)
            lane, place, piece = self.backward(edges, back, at, zero, size)
            counts[own] = np.bincount(lane, minlength=len(own))
            parts.append((own[lane], self._ids(text, at[lane] + place, piece) if len(lane) else piece))
        lanes, ids = (np.concatenate([np.zeros(0, np.int32), *x]) for x in zip(*parts, strict=True))
        return ids[np.argsort(lanes, kind="stable")], np.r_[0, np.cumsum(counts)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of each text, and where each text's begin. A space goes before each text that isn't empty."""
        filled = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[filled], 32)
        offsets = offsets + np.r_[0, np.cumsum(np.diff(offsets) > 0)]
        cut = np.zeros(len(data), bool)
        cut[offsets[:-1][filled]] = True
        if self.apart:  # no piece goes on after the end of a word
            cut[1:] |= (data[1:] == 32) & (data[:-1] != 32)
        starts = np.flatnonzero(cut)
        ends = np.r_[starts[1:], len(data)][: len(starts)]
        _, one, which = np.unique(Rolling(byte_codes(data)).spans(starts, ends), return_index=True, return_inverse=True)
        ids, first = self.segment(data, starts[one], ends[one])
        times = np.diff(first)[which]
        flat = ids[np.repeat(first[which], times) + _counting(times)]
        return flat, np.r_[0, np.cumsum(times)][np.searchsorted(starts, offsets)]


def _counting(times: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each n in ``times``."""
    return np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)


def decode(model: PieceModel, ids: np.ndarray, first: np.ndarray) -> pa.Array:
    """The texts of sequences of pieces, without the space before each."""
    size = np.diff(model.offsets)[ids]
    data = model.data[np.repeat(model.offsets[ids], size) + _counting(size)]
    offsets = np.r_[0, np.cumsum(size)][first]
    filled = offsets[:-1][np.diff(offsets) > 0]
    data = np.delete(data, filled)
    offsets = offsets - np.r_[0, np.cumsum(np.diff(offsets) > 0)]
    return pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _schema(docs: DataFrame) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)


def encode_texts(docs: DataFrame, model: PieceModel, check: bool = False) -> DataFrame:
    """``docs`` with a column ``pieces``, the ids of each text's pieces. With ``check``, a column
    ``round_trip`` says whether they spell the same text.

    Only ``text`` is read; a column named ``pieces`` is replaced. An empty text has no pieces and a null
    one has null. Characters without a piece of their own are spelled in bytes, so that ``decode_texts``
    gives back every text exactly.
    """
    docs = docs.drop("pieces", "round_trip") if check else docs.drop("pieces")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the model's file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(shared.value)
        for part in slices(batches):
            ids, first = segmenter.encode(*text_bytes(part.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids), mask=part.column("text").is_null())
            out = part.append_column("pieces", lists)
            if check:  # by the same worker, so that a task needs only one
                same = pc.equal(decode(shared.value, ids, first), part.column("text").cast(pa.string()))
                out = out.append_column("round_trip", same.fill_null(True))
            yield out

    long = F.coalesce(F.octet_length("text") > GIANT, F.lit(False))
    giants = _encode_giants(docs.filter(long), model)
    if check:
        giants = decode_texts(giants, model).withColumn("round_trip", F.col("text").eqNullSafe(F.col("decoded"))).drop("decoded")
    schema = _schema(docs) + "pieces array<int>" + (", round_trip boolean" if check else "")
    return docs.filter(~long).mapInArrow(encode, schema).unionByName(giants)


def _encode_giants(docs: DataFrame, model: PieceModel) -> DataFrame:
    """The same for giant documents, each cut into chunks that any task may take."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    longest = Segmenter(model).longest

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=1):
            data = np.r_[np.uint8(32), text_bytes(part.column("text"))[0]].tobytes()
            for block in range(0, len(data), CHUNK * 256):
                at = range(block, min(block + CHUNK * 256, len(data)), CHUNK)
                yield pa.record_batch([
                    pa.array([part.column("document")[0].as_py()] * len(at), pa.int64()), pa.array([k // CHUNK for k in at], pa.int32()),
                    pa.array([min(CHUNK, len(data) - k) for k in at], pa.int32()), pa.array([data[k : k + CHUNK + longest] for k in at], pa.binary()),
                ], ["document", "number", "size", "data"])

    def read(part: pa.RecordBatch):
        data, offsets = text_bytes(part.column("data"))
        segmenter = Segmenter(shared.value)
        return segmenter, data, segmenter._edges(data), offsets[:-1], part.column("size").to_numpy().astype(np.int64)

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "data", limit=32 * CHUNK):
            segmenter, _, edges, starts, size = read(part)
            enter = np.tile(np.arange(longest), len(part))
            lanes = np.repeat(np.arange(len(part)), longest)
            best, _ = segmenter.forward(edges, starts[lanes], starts[lanes] + size[lanes], enter)
            table = best[size[lanes][:, None] + np.arange(longest), np.arange(len(lanes))[:, None]].reshape(len(part), -1)
            yield pa.record_batch([part.column("document"), part.column("number"), pa.array([x.tobytes() for x in table], pa.binary())], ["document", "number", "matrix"])

    def ways(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        score, back = np.full(longest, -np.inf), []
        score[0] = 0
        for matrix in rows["matrix"]:
            sums = score[:, None] + np.frombuffer(matrix.as_buffer()).reshape(longest, longest)
            back.append(sums.argmax(axis=0))
            score = sums.max(axis=0)
        states = [0]  # the last piece ends where the text does
        for step in reversed(back):
            states.append(int(step[states[-1]]))
        states = states[::-1]
        return pa.table([rows["document"], rows["number"], pa.array(states[:-1], pa.int32()), pa.array(states[1:], pa.int32())], ["document", "number", "enter", "leave"])

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "data", limit=256 * CHUNK):
            segmenter, data, edges, starts, size = read(part)
            enter, leave = (part.column(name).to_numpy().astype(np.int64) for name in ("enter", "leave"))
            _, back = segmenter.forward(edges, starts, starts + size, enter)
            lane, at, piece = segmenter.backward(edges, back, starts, enter, size + leave)
            first = np.searchsorted(lane, np.arange(len(part) + 1)).astype(np.int32)
            ids = segmenter._ids(data, starts[lane] + at, piece)
            yield pa.record_batch([part.column("document"), part.column("number"), pa.ListArray.from_arrays(pa.array(first), pa.array(ids))], ["document", "number", "ids"])

    named = docs.withColumn("giant document", F.xxhash64("text"))
    texts = named.select(F.col("giant document").alias("document"), "text").dropDuplicates(["document"])
    # Few giant documents come from few tasks; their chunks are dealt to all.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = texts.mapInArrow(cut, "document bigint, number int, size int, data binary").repartition(tasks, "document", "number")
    best = chunks.mapInArrow(matrices, "document bigint, number int, matrix binary").groupBy("document").applyInArrow(ways, "document bigint, number int, enter int, leave int")
    traced = chunks.join(best, ["document", "number"]).mapInArrow(trace, "document bigint, number int, ids array<int>")
    joined = traced.groupBy("document").agg(F.sort_array(F.collect_list(F.struct("number", "ids"))).alias("parts"))
    pieces = joined.select(F.col("document").alias("giant document"), F.flatten("parts.ids").alias("pieces"))
    return named.join(pieces, "giant document").select(*docs.columns, "pieces")


def decode_texts(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` with a column ``decoded``, the text that its ``pieces`` spell; null for null."""
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.r_[0, np.cumsum(batch.column("pieces").value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]
            cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(DECODED, ends[-1], DECODED)), len(batch)])
            for at, to in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                part = batch.slice(at, to - at)
                lists = part.column("pieces")
                first = np.r_[0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))].astype(np.int64)
                texts = decode(shared.value, lists.flatten().to_numpy(), first)
                yield part.append_column("decoded", pa.array(texts.to_pylist(), pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False)) if lists.null_count else texts)

    return encoded.mapInArrow(read, _schema(encoded) + "decoded string")
