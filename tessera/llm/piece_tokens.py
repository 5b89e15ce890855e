"""Encode and decode with a SentencePiece BPE vocabulary by vectorised merge rounds.

Text is cut into words that no piece spans, and each distinct word is encoded once.  The symbols of
all distinct words lie in one flat array.  Every round finds the best-ranked neighbouring pair of
each word (a segmented minimum), merges that pair from the left in all words at once and compacts
the arrays, until no pair is left.  The ids equal those of the sentencepiece library.

Merging all places of a pair in one round is exact only when no merge that it makes possible ranks
as high as the pair itself.  Pieces without this property merge at their leftmost place only.
Words of more than ``LONG_WORD`` symbols, whose rounds would cost quadratic time, are merged one
pair at a time from a heap instead.
"""

from __future__ import annotations

import codecs
import functools
import heapq
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow_text import add_columns, slices, spell

SPACE = "▁"
LONG_WORD = 400
#: Bytes of text that are encoded at once, and ids that are decoded at once.
ENCODE_BYTES = 4 << 20
DECODE_IDS = 1 << 20
NONE = np.int32(2**31 - 1)
_UNKNOWN = 1 << 16  # symbols from here on are single characters that no piece contains

codecs.register_error("each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class PieceModel:
    """Vocabulary, merge table and byte forms of a SentencePiece BPE model file.

    Supported are models as they are common for language models: identity normalisation, a leading
    space added to each text, spaces kept as they are, and byte pieces for unknown characters.
    """

    def __init__(self, path: str):
        import sentencepiece

        lib = sentencepiece.SentencePieceProcessor(model_file=path)
        if lib.encode(" a  b ", out_type=str) != lib.encode(lib.decode(lib.encode(" a  b ")), out_type=str):
            raise ValueError("the model changes spaces, which is not supported")
        size = lib.get_piece_size()
        pieces = [lib.id_to_piece(i) for i in range(size)]
        plain = [not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i)) for i in range(size)]
        self.end_id = lib.eos_id()
        self.byte_ids = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        if not all(lib.is_byte(int(i)) for i in self.byte_ids):
            raise ValueError("the model has no byte pieces")
        symbols = {p: i for i, p in enumerate(pieces) if plain[i]}
        #: Characters that occur in pieces but are none themselves can still be merged.
        for c in sorted({c for p in symbols for c in p} - symbols.keys()):
            symbols[c] = max(size, len(symbols) + size)
        if max(symbols.values()) >= _UNKNOWN:
            raise ValueError("vocabularies of over 60,000 pieces are not supported")
        self.extra = {i: c for c, i in symbols.items() if i >= size}
        self.of_char = np.full(0x110000, -1, dtype=np.int32)
        for c, i in symbols.items():
            if len(c) == 1:
                self.of_char[ord(c)] = i
        scores = np.array([lib.get_score(i) for i in range(size)])
        ranks = np.searchsorted(np.unique(-scores), -scores).astype(np.int32)
        merges = [
            (symbols[p[:k]], symbols[p[k:]], i)
            for p, i in symbols.items()
            for k in range(1, len(p))
            if p[:k] in symbols and p[k:] in symbols
        ]
        left, right, made = np.array(merges, dtype=np.int64).T
        self._fill_table(left << 16 | right, made.astype(np.int32))
        self.rank = np.append(ranks, np.full(_UNKNOWN - size, NONE, dtype=np.int32))
        self.alone = np.zeros(_UNKNOWN, dtype=bool)  # merges at its leftmost place only
        for side in (left, right):
            self.alone[side[self.rank[made] <= self.rank[side]]] = True
        surfaces = [
            b"" if lib.is_control(i) else bytes([int(p[3:5], 16)]) if lib.is_byte(i)
            else (p if plain[i] else " ⁇ ").replace(SPACE, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.surface_size = np.array([len(s) for s in surfaces], dtype=np.int64)
        self.surface_start = np.cumsum(self.surface_size) - self.surface_size
        self.surface = np.frombuffer(b"".join(surfaces), dtype=np.uint8)
        self.starts_with_space = np.array([p.startswith(SPACE) and plain[i] for i, p in enumerate(pieces)])
        self.silent = np.array([lib.is_control(i) for i in range(size)])

    def _fill_table(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Open addressing: a pair lies at its hash or at one of the places after it."""
        self.bits = int(np.ceil(np.log2(len(keys) * 8)))
        self.keys = np.full((1 << self.bits) + 64, -1, dtype=np.int64)
        self.values = np.full(len(self.keys), -1, dtype=np.int32)
        at, rest = self._hash(keys), np.arange(len(keys))
        self.probes = 0
        while len(rest):
            free = rest[self.keys[at[rest]] < 0]
            place, first = np.unique(at[free], return_index=True)
            self.keys[place], self.values[place] = keys[free[first]], values[free[first]]
            rest = np.setdiff1d(rest, free[first])
            at[rest] += 1
            self.probes += 1

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        keys = left.astype(np.int64) << 16 | right
        keys[(left >= _UNKNOWN) | (right >= _UNKNOWN)] = -2
        at = self._hash(keys)
        out = np.full(len(keys), -1, dtype=np.int32)
        rest = None
        for _ in range(self.probes):
            found = self.keys[at]
            hit = found == (keys if rest is None else keys[rest])
            if rest is None:
                out[hit] = self.values[at[hit]]
                rest = np.flatnonzero(~hit & (found >= 0))
                at = at[rest]
            else:
                out[rest[hit]] = self.values[at[hit]]
                go = ~hit & (found >= 0)
                rest, at = rest[go], at[go]
            if not len(rest):
                break
            at = at + 1
        return out

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one word pair by pair, best rank first and leftmost among equals."""
        sym, n = symbols.tolist(), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self.merged(symbols[:-1], symbols[1:])
        heap = [(int(self.rank[m]), i, int(m), sym[i], sym[i + 1]) for i, m in enumerate(first) if m >= 0]
        heapq.heapify(heap)

        def push(i: int, j: int) -> None:
            m = int(self.merged(np.array([sym[i]]), np.array([sym[j]]))[0])
            if m >= 0:
                heapq.heappush(heap, (int(self.rank[m]), i, m, sym[i], sym[j]))

        while heap:
            _, i, made, left, right = heapq.heappop(heap)
            j = after[i]
            if sym[i] != left or j >= n or sym[j] != right:
                continue
            sym[i], sym[j], after[i] = made, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
                push(i, after[i])
            if before[i] >= 0:
                push(before[i], i)
        return np.array([s for s in sym if s >= 0], dtype=np.int32)

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """The ids of each word; spaces within words are already written as U+2581."""
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        sym = self.of_char[chars]
        sym = np.where(sym < 0, chars.astype(np.int32) + _UNKNOWN, sym)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        long = sizes > LONG_WORD
        if long.any():
            ends = np.cumsum(sizes)
            for w in np.flatnonzero(long):
                ids = self.merge_long(sym[ends[w] - sizes[w] : ends[w]])
                done.append((ids, np.full(len(ids), w)))
            sym, word = sym[~long[word]], word[~long[word]]
        made = self._pairs(sym, word)
        while len(sym):
            rank = np.where(made >= 0, self.rank[made], NONE)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            over = best == NONE
            if over.any():
                done.append((sym[over], word[over]))
                live = ~over
                sym, word, made, rank, best = sym[live], word[live], made[live], rank[live], best[live]
            hits = np.flatnonzero(rank == best)
            if not len(hits):
                break
            # Of places that overlap in a row, every other one merges; some pieces only merge once.
            new_row = np.diff(hits, prepend=-2) != 1
            row_start = hits[np.flatnonzero(new_row)][np.cumsum(new_row) - 1]
            first = np.diff(word[hits], prepend=-1) != 0
            once = np.zeros(len(hits), dtype=bool)
            if (held := self.alone[made[hits]]).any():
                # One such piece makes its whole word merge at the leftmost place.
                once = np.bincount(word[hits], weights=held)[word[hits]] > 0
            hits = hits[np.where(once, first, (hits - row_start) % 2 == 0)]
            sym[hits] = made[hits]
            stay = np.ones(len(sym), dtype=bool)
            stay[hits + 1] = False
            changed = np.zeros(len(sym), dtype=bool)
            changed[hits] = True
            sym, word, made, changed = sym[stay], word[stay], made[stay], changed[stay]
            redo = np.flatnonzero(changed | np.append(changed[1:], False))
            made[redo] = -1
            inner = redo[redo + 1 < len(sym)]
            inner = inner[word[inner] == word[inner + 1]]
            made[inner] = self.merged(sym[inner], sym[inner + 1])
        return self._as_lists(done, len(words))

    def _pairs(self, sym: np.ndarray, word: np.ndarray) -> np.ndarray:
        made = np.full(len(sym), -1, dtype=np.int32)
        inner = np.flatnonzero(word[:-1] == word[1:])
        made[inner] = self.merged(sym[inner], sym[inner + 1])
        return made

    def _as_lists(self, done: list[tuple[np.ndarray, np.ndarray]], n: int) -> pa.ListArray:
        """Gather finished symbols by word; characters that are no pieces become their bytes."""
        sym = np.concatenate([s for s, _ in done] or [np.zeros(0, np.int32)])
        word = np.concatenate([w for _, w in done] or [np.zeros(0, np.int64)])
        order = np.argsort(word, kind="stable")
        sym, word = sym[order], word[order]
        odd = np.flatnonzero(sym >= len(self.surface_size))
        if len(odd):
            texts = [(self.extra.get(int(s)) or chr(int(s) - _UNKNOWN)).encode("utf-8", "surrogatepass") for s in sym[odd]]
            width = np.ones(len(sym), dtype=np.int64)
            width[odd] = [len(t) for t in texts]
            at = np.repeat(np.cumsum(width)[odd] - width[odd], width[odd])
            at += np.arange(len(at)) - np.repeat(np.cumsum(width[odd]) - width[odd], width[odd])
            sym, word = np.repeat(sym, width), np.repeat(word, width)
            sym[at] = self.byte_ids[np.frombuffer(b"".join(texts), dtype=np.uint8)]
        ends = np.cumsum(np.bincount(word, minlength=n))
        return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(sym.astype(np.int32)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, with the end id last."""
        spaced = pc.replace_substring(texts, SPACE, " ")
        runs = pc.or_(pc.match_substring(spaced, "  "), pc.starts_with(spaced, " "))
        lists = pc.split_pattern(pc.if_else(runs, "", spaced), " ")
        offsets = lists.offsets.to_numpy().astype(np.int64)
        coded = lists.flatten().dictionary_encode()
        codes, words = coded.indices.to_numpy(zero_copy_only=False), [SPACE + w for w in coded.dictionary.to_pylist()]
        sizes = np.diff(offsets)
        sizes[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = 0
        own: dict[str, int] = {}
        apart: dict[int, np.ndarray] = {}
        for d in np.flatnonzero(runs.to_numpy(zero_copy_only=False)):
            found = re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + spaced[int(d)].as_py().replace(" ", SPACE))
            apart[int(d)] = np.array([own.setdefault(w, len(words) + len(own)) for w in found])
            sizes[d] = len(found)
        ids = self.encode_words(words + list(own))
        keep = np.repeat(sizes > 0, np.diff(offsets))
        if apart:
            parts = [apart.get(d, codes[a:b]) for d, (a, b) in enumerate(zip(offsets[:-1] - offsets[0], offsets[1:] - offsets[0]))]
            codes = np.concatenate([p[: sizes[d]] for d, p in enumerate(parts)])
        else:
            codes = codes[keep]
        # Each text ends with the end id, held as one word more.
        end = len(ids)
        ends = np.cumsum(sizes)
        codes = np.insert(codes.astype(np.int64), ends, end)
        starts = np.append(ids.offsets.to_numpy(), ids.offsets[-1].as_py() + 1).astype(np.int64)
        flat = np.append(ids.values.to_numpy(), np.int32(self.end_id))
        found, bounds = spell(codes, np.append(0, ends + np.arange(1, len(ends) + 1)), starts, flat)
        return pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(found))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of id lists; bytes that are no UTF-8 become U+FFFD, each on its own."""
        offsets = ids.offsets.to_numpy().astype(np.int64)
        offsets, flat = offsets - offsets[0], ids.flatten().to_numpy(zero_copy_only=False)
        size = self.surface_size[flat]
        start = self.surface_start[flat].copy()
        # The space in front of a text was added when it was encoded.
        heard = np.flatnonzero(~self.silent[flat])
        place = np.searchsorted(heard, offsets[:-1])
        some = place < len(heard)
        firsts = heard[place[some]]
        firsts = firsts[(firsts < offsets[1:][some]) & self.starts_with_space[flat[firsts]]]
        size[firsts] -= 1
        start[firsts] += 1
        ends = np.append(0, np.cumsum(size))
        at = np.repeat(start - ends[:-1], size) + np.arange(ends[-1])
        data, bounds = self.surface[at].tobytes(), ends[offsets]
        try:
            data.decode()
            return pa.StringArray.from_buffers(
                len(ids), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
            )
        except UnicodeDecodeError:
            return pa.array([data[a:b].decode("utf-8", "each_byte") for a, b in zip(bounds[:-1], bounds[1:])], pa.string())


@functools.cache
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_texts(df: DataFrame, model_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``ids``, the token ids of the whole text with an end id.  A null text counts as
    an empty one, which has the end id alone.  An input column named ``ids`` is replaced."""
    added = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType(), False))])
    return add_columns(df, text, added, lambda texts: {"ids": piece_model(model_path).encode(texts)}, keep, ENCODE_BYTES)


def decode_ids(df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """``df`` with ``decoded``, the text that the ids stand for (null for null ids)."""
    schema = T.StructType([f for f in df.schema if f.name.lower() != "decoded"] + [T.StructField("decoded", T.StringType())])
    names = schema.names

    def run(batches):
        for batch in slices(batches, ids, DECODE_IDS):
            lists = batch.column(ids)
            texts = piece_model(model_path).decode(pc.fill_null(lists, pa.scalar([], lists.type)))
            texts = pc.if_else(pc.is_null(lists), None, texts)
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names[:-1]] + [texts], names=names)

    return df.select(*names[:-1]).mapInArrow(run, schema)


def token_digests(df: DataFrame, model_path: str) -> DataFrame:
    """Per document the number of its tokens, and SHA-256 digests of the ids and the decoded text.

    Each slice of texts is encoded and decoded in one pass, so a task needs one Python process.
    """
    added = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType(), False)), T.StructField("decoded", T.StringType())])

    def code(texts: pa.Array) -> dict:
        ids = piece_model(model_path).encode(texts)
        return {"ids": ids, "decoded": piece_model(model_path).decode(ids)}

    coded = add_columns(df, "text", added, code, ["doc_id"], ENCODE_BYTES)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
