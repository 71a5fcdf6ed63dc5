"""SentencePiece encoding and decoding as weighted finite-state transduction.

A model is compiled once into a transducer. It reads characters, and its states
are the beginnings of pieces. States where a piece ends lead back to the start
and write that piece's id. The normaliser is composed into the arcs, so U+2581 is
read like a blank; an input starts with an inserted blank. Characters that no
piece holds have arcs of their own, which write their bytes.

Composing the transducer with an input gives a lattice whose arcs are pieces. The
encoding is its shortest path in the tropical semiring.

In unigram models a piece weighs its negative score. In models of merged pairs
scores only rank the merges, and sums of them mean nothing; there, weights
belong to neighbouring pieces. Two neighbours weigh nothing if merging their
joint characters gives just these two, and infinity otherwise. One path alone
has a finite weight, and it is the encoding, because merges inside two
neighbours never depend on what surrounds them. It is found depth first, longest
pieces first. Every beginning of an input has one encoding too, so no place is
left twice.

No piece has a blank after another character, so an input falls apart before
each run of blanks. A task remembers the ids of parts; the new parts of a batch
are composed, and their paths found, all at once.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.sources.tables import read_source

BLANK = "▁"
#: Parts of inputs that a task remembers before it starts afresh.
MEMORY = 1 << 19
#: Characters that are composed at once.
BLOCK = 1 << 18
#: Stands behind every part; beyond all characters.
STOP = 0x110000

_NORMAL, _UNKNOWN, _USER, _BYTE, _UNUSED = 1, 2, 4, 6, 5
_UNIGRAM, _BPE = 1, 2


class Lookup:
    """Values of whole-number keys, looked up for many keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits, self.held = (2 * len(keys) + 8).bit_length(), 0
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, -1, np.int64)
        self.add(keys, values)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add keys that are not held yet."""
        self.held += len(keys)
        if 2 * self.held > len(self.keys):
            old = self.keys >= 0
            self.__init__(np.r_[self.keys[old], keys], np.r_[self.values[old], values])
            return
        at = self._home(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys
            self.values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], (at[~placed] + 1) & (len(self.keys) - 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of every key, -1 for keys without one."""
        at = self._home(keys)
        held = self.keys[at]
        found = np.where(held == keys, self.values[at], -1)
        left = np.flatnonzero((held != keys) & (held >= 0))
        while len(left):
            at[left] = (at[left] + 1) & (len(self.keys) - 1)
            held = self.keys[at[left]]
            same = held == keys[left]
            found[left[same]] = self.values[at[left[same]]]
            left = left[~same & (held >= 0)]
        return found


class Parts(dict):
    """Numbers of parts in the order they came, and their ids, one after the
    other."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []
        self.ids, self.stops, self.filled = np.empty(1 << 16, np.int32), np.zeros(MEMORY + 1, np.int64), 0

    def __missing__(self, part: str) -> int:
        self.new.append(part)
        self[part] = number = len(self)
        return number

    def store(self, ids: np.ndarray, stops: np.ndarray) -> None:
        """Add the ids of the next parts."""
        start = self.stops[self.filled]
        while start + len(ids) > len(self.ids):
            self.ids = np.r_[self.ids, np.empty_like(self.ids)]
        while self.filled + len(stops) >= len(self.stops):
            self.stops = np.r_[self.stops, np.empty_like(self.stops)]
        self.ids[start : start + len(ids)] = ids
        self.stops[self.filled + 1 : self.filled + 1 + len(stops)] = start + stops
        self.filled += len(stops)

    def joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a row of parts, and how many there are before each and in all."""
        sizes = self.stops[numbers + 1] - self.stops[numbers]
        before = np.r_[0, np.cumsum(sizes)]
        return self.ids[np.repeat(self.stops[numbers] - before[:-1], sizes) + np.arange(before[-1])], before


class PieceTransducer:
    """The compiled transducer of one SentencePiece model."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or not rules.escape_whitespaces:
            raise ValueError("only models without a character map and with escaped blanks are supported")
        if proto.trainer_spec.model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and byte-pair models are supported")
        if any(p.type == _USER for p in proto.pieces):
            raise ValueError("user-defined pieces are not supported")
        self.merges = proto.trainer_spec.model_type == _BPE
        self.blank_first, self.single_blanks = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        pieces = {p.piece.replace(BLANK, " "): (i, -p.score) for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        if any(" " in p.lstrip(" ") for p in pieces):
            raise ValueError("pieces that run over a blank are not supported")
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN)
        bytes_ = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.bytes = [bytes_[b] for b in range(256)] if len(bytes_) == 256 else None
        spelled = [b"" if p.type != _NORMAL else p.piece.replace(BLANK, " ").encode() for p in proto.pieces]
        for b, i in bytes_.items():
            spelled[i] = bytes([b])
        spelled[self.unknown] = " ⁇ ".encode()
        #: bytes that each id writes, and which of them count
        longest = max(map(len, spelled))
        self._spelled = np.frombuffer(b"".join(x.ljust(longest, b"\0") for x in spelled), np.uint8).reshape(-1, longest)
        self._written = np.arange(longest) < np.array([*map(len, spelled)])[:, None]

        halves = self._halves(pieces) if self.merges else {}
        names = [p for p in pieces if not self.merges or len(p) == 1 or p in halves]
        number = {p: n for n, p in enumerate(names)}
        #: per piece, and last for a character that none holds: length, id, weight
        self.length = np.array([*map(len, names), 1])
        self.ids = np.array([*(pieces[p][0] for p in names), self.unknown], np.int32)
        self.weight = np.array([*(pieces[p][1] for p in names), max((w for _, w in pieces.values()), default=0.0) + 10.0])
        self._compile(names)
        if self.merges:
            self._compile_merges(names, number, halves)
        # characters that no longer piece holds stand alone, so inputs are cut there too
        joined = {c for p in names if len(p) > 1 for c in p}
        alone = "".join(re.escape(c) for c in "\n\t\r" if c not in joined)
        blank, other = f"[ {BLANK}]", f"[^ {BLANK}{alone}]"
        self._part = re.compile((f"[{alone}]|" if alone else "") + f"{blank}*{other}+|{blank}+")
        self._known = Parts()

    def _compile(self, names: list[str]) -> None:
        """States and arcs. A state is a beginning of a piece; a key of
        ``steps`` is a state and the next character."""
        states, keys, values, ends = {"": 0}, [], [], [-1]
        for number, piece in enumerate(names):
            for stop in range(1, len(piece) + 1):
                if piece[:stop] not in states:
                    states[piece[:stop]] = len(states)
                    ends.append(-1)
                    for char in (" ", BLANK) if piece[stop - 1] == " " else piece[stop - 1]:
                        keys.append(states[piece[: stop - 1]] << 21 | ord(char))
                        values.append(states[piece[:stop]])
            ends[states[piece]] = number
        self.steps, self.ends = Lookup(np.array(keys, np.int64), np.array(values, np.int64)), np.array(ends)

    def _compile_merges(self, names: list[str], number: dict[str, int], halves: dict[str, tuple[str, str, float]]) -> None:
        """Per piece the two that merge into it and the rank of that merge, -1
        for single characters; and the rank of every two that make a piece."""
        ranks = {w: n for n, w in enumerate(sorted({h[2] for h in halves.values()}))}
        rows = [(number[h[0]], number[h[1]], ranks[h[2]]) if (h := halves.get(p)) else (-1, -1, -1) for p in names]
        self.first, self.second, self.rank = np.array([*rows, (-1, -1, -1)]).T.copy()
        joints = [
            (number[p[:i]] << 32 | number[p[i:]], ranks[h[2]]) for p, h in halves.items() for i in range(1, len(p)) if p[:i] in number and p[i:] in number
        ]
        self.joints = Lookup(*np.array(joints, np.int64).reshape(-1, 2).T)
        self._fits = Lookup(np.empty(0, np.int64), np.empty(0, np.int64))

    @staticmethod
    def _halves(pieces: dict[str, tuple[int, float]]) -> dict[str, tuple[str, str, float]]:
        """The two pieces whose merge makes each longer piece, and its weight.
        Pieces that no order of merges makes are dropped: no path can use them."""
        halves: dict[str, tuple[str, str, float]] = {}

        def side_by_side(left: str, right: str) -> bool:
            """``_fit`` for two pieces while the merges are still being found."""
            left_until = right_until = math.inf
            while True:
                joint, a, b = halves.get(left + right), halves.get(left), halves.get(right)
                if joint and joint[2] < left_until and joint[2] <= right_until:
                    return False
                if a and (not b or a[2] > b[2]):
                    left, left_until = a[1], a[2]
                elif b:
                    right, right_until = b[0], b[2]
                else:
                    return True

        for piece, (_, weight) in sorted(pieces.items(), key=lambda x: x[1][1]):
            made = [(piece[:i], piece[i:]) for i in range(1, len(piece)) if all(len(x) == 1 or x in halves for x in (piece[:i], piece[i:]))]
            pair = next((x for x in made if side_by_side(*x)), None)
            if pair and all(x in pieces for x in pair):
                halves[piece] = (*pair, weight)
        return halves

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the joint characters leaves these two pieces side by
        side. Takes their merges back from the last to the first; at each
        stage, the two that touch must not have had a better merge together."""
        fits, open_ = np.ones(len(left), np.int64), np.arange(len(left))
        left_until = right_until = np.full(len(left), len(self.rank))
        while len(open_):
            joint, a, b = self.joints.find(left << 32 | right), self.rank[left], self.rank[right]
            better = (joint >= 0) & (joint < left_until) & (joint <= right_until)  # of equal merges the left one comes first
            fits[open_[better]] = 0
            go, back = ~better & ((a >= 0) | (b >= 0)), a > b
            left, right, left_until, right_until = (
                np.where(back, self.second[left], left)[go], np.where(back, right, self.first[right])[go],
                np.where(back, a, left_until)[go], np.where(back, right_until, b)[go],
            )
            open_ = open_[go]
        return fits

    def _fits_after(self, last: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """``_fit``, remembered; anything fits at the start of a part (-1)."""
        keys = np.where(last < 0, 0, last) << 32 | piece
        found = self._fits.find(keys)
        new = np.unique(keys[(found < 0) & (last >= 0)])
        if len(new):
            if self._fits.held > 4 * MEMORY:
                self._fits = Lookup(new[:0], new[:0])
                new = np.unique(keys[last >= 0])
            self._fits.add(new, self._fit(new >> 32, new & 0xFFFFFFFF))
            found = self._fits.find(keys)
        return (found == 1) | (last < 0)

    def _lattice(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compose the transducer with an input: the pieces that start at
        every place, short ones first, and where each place's pieces begin."""
        found, at, length = [], np.arange(len(codes)), 0
        state = np.zeros(len(codes), np.int64)
        while len(at):
            state = self.steps.find(state << 21 | codes[at + length])
            at, state, length = at[state >= 0], state[state >= 0], length + 1
            piece = self.ends[state]
            found.append((at[piece >= 0], piece[piece >= 0]))
        lone = codes != STOP
        lone[found[0][0]] = False
        found.insert(0, (np.flatnonzero(lone), np.full(np.count_nonzero(lone), len(self.ids) - 1)))
        first = np.zeros(len(codes) + 1, np.int64)
        for places, _ in found:
            first[places + 1] += 1
        first = np.cumsum(first)
        free, pieces = first[:-1].copy(), np.empty(first[-1], np.int64)
        for places, piece in found:
            pieces[free[places]] = piece
            free[places] += 1
        return pieces, first

    def _only_path(self, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The path of finite weight, for merged pairs: the piece that ends at
        every place of it."""
        taken, dead = np.full(len(first), -1), np.zeros(len(first), bool)
        at, arc = starts, first[starts + 1] - 1
        while len(at):
            stuck = arc < first[at]  # no path goes on from here: take the last piece back
            dead[at[stuck]] = True
            arc = np.where(stuck, taken[at], arc)
            at = np.where(stuck, at - self.length[pieces[arc]], at)
            last, piece = taken[at], pieces[arc]
            to = at + self.length[piece]
            fits = ~dead[to] & self._fits_after(np.where(last < 0, -1, pieces[last]), piece)
            taken[to[fits]] = arc[fits]
            at = np.where(fits, to, at)
            arc = np.where(fits, first[at + 1] - 1, arc - 1)
            going = at < ends
            at, arc, ends = at[going], arc[going], ends[going]
        return np.where(taken < 0, -1, pieces[taken])

    def _shortest_path(self, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The path of least total weight, for unigram models, likewise."""
        came, best = np.full(len(first), -1), np.full(len(first), np.inf)
        best[starts] = 0.0
        at = starts
        while len(at):
            arc = first[at]
            open_ = arc < first[at + 1]
            while open_.any():
                piece, weight = pieces[arc[open_]], best[at[open_]]
                to, weight = at[open_] + self.length[piece], weight + self.weight[piece]
                better = weight < best[to]
                best[to[better]], came[to[better]] = weight[better], piece[better]
                arc = arc + 1
                open_ &= arc < first[at + 1]
            at = at + 1
            at, ends = at[at < ends], ends[at < ends]
        return came

    def _compose(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts, and where those of each stop."""
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(sizes + 1) - 1
        codes = np.frombuffer(("\0".join(parts) + "\0").encode("utf-32-le"), np.uint32).astype(np.int64)
        codes[ends] = STOP
        came = (self._only_path if self.merges else self._shortest_path)(ends - sizes, ends, *self._lattice(codes))
        on_path, at, until = np.zeros(len(came), bool), ends, ends - sizes
        while len(at):
            on_path[at] = True
            at = at - self.length[came[at]]
            at, until = at[at > until], until[at > until]
        places = np.flatnonzero(on_path)
        pieces = came[places]
        lone = pieces == len(self.ids) - 1
        ids = self.ids[pieces]
        stops = np.searchsorted(places, ends, side="right")
        if lone.any():  # spell characters that no piece holds
            if self.bytes:
                spelled = [[self.bytes[b] for b in chr(c).encode()] for c in codes[places[lone] - 1]]
                more = np.ones(len(ids), np.int64)
                more[lone] = [len(x) for x in spelled]
                ids = np.repeat(ids, more)
                ids[np.repeat(lone, more)] = [i for x in spelled for i in x]
            else:  # a run of them is one piece
                more = ~(lone & np.r_[False, lone[:-1]] & ~np.isin(np.arange(len(ids)), stops))
                ids = ids[more]
            stops = np.cumsum(more)[stops - 1]
        return ids, stops

    def _inserted(self, text: str) -> str:
        """The text with the blank that stands before it, and single blanks
        where the model asks for them."""
        if self.single_blanks:
            text = re.sub(f"[ {BLANK}]+", " ", text).strip(" ")
        return " " + text if self.blank_first and text else text

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of every text; none for an empty one."""
        if len(self._known) > MEMORY:
            self._known = Parts()
        known, numbers, sizes = self._known, [], []
        for text in texts:
            parts = self._part.findall(self._inserted(text))
            numbers.append(np.fromiter(map(known.__getitem__, parts), np.int64, len(parts)))
            sizes.append(len(parts))
        block, size = [], 0
        for n, part in enumerate(known.new, 1):
            block.append(part)
            size += len(part)
            if size >= BLOCK or n == len(known.new):
                known.store(*self._compose(block))
                block, size = [], 0
        known.new = []
        ids, before = known.joined(np.concatenate(numbers)) if texts else (np.empty(0, np.int32), np.zeros(1, np.int64))
        return np.split(ids, before[np.cumsum(sizes)[:-1]]) if texts else []

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; bytes that aren't valid UTF-8 become U+FFFD."""
        text = self._spelled[ids][self._written[ids]].tobytes().decode("utf-8", "replace")
        return text.removeprefix(" ") if self.blank_first else text


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (id, n_tokens, token_ids, restored).

    ``restored`` says whether decoding the ids gives the text again. Null and
    empty texts have no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # the model file, half a megabyte

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceTransducer(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = [x or "" for x in batch.column("text").to_pylist()]
                ids = pieces.encode_all(texts)
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), np.concatenate(ids) if ids else np.empty(0, np.int32))
                restored = [pieces.decode(i) == x for i, x in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes), lists, pa.array(restored, pa.bool_())], names=["id", "n_tokens", "token_ids", "restored"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, token_ids array<int>, restored boolean").withColumnRenamed("id", id_col)


def model_bytes(path: str | None = None) -> bytes:
    """The model file at ``path``, read where the job is started; by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def token_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents with the default model: doc_id, n_tokens,
    token_ids, restored."""
    return encode_documents(read_source(spark, root, "documents"), model_bytes())
