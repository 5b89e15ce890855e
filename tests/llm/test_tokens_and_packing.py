"""Token ids against the public libraries, and packings against their rules."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import packing, piece_tokens
from tessera.llm.piece_tokens import PieceModel

ODD = ["", " ", "  a  b   ", "\n", "a\n b", "▁", "x▁y", "日本語 😀", "a" * 1000, " " * 37 + "x", "aaaa bbbb    cccc", "\x00", "<s> </s>", "x\n\n y"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts(seed=1):
    rng = random.Random(seed)
    return ODD + ["".join(rng.choice("abeth  ion.-=\n日é") for _ in range(rng.randint(0, 60))) for _ in range(1500)]


def test_piece_ids_and_decoding_equal_the_library():
    import sentencepiece

    path, texts = tokenizer("piece_bpe_32k.model"), made_up_texts()
    lib, model = sentencepiece.SentencePieceProcessor(model_file=path), PieceModel(path)
    want = lib.encode(texts, add_eos=True)
    assert model.encode(pa.array(texts)).to_pylist() == want
    rng = random.Random(2)
    loose = want + [[rng.randrange(32000 if k % 2 else 300) for _ in range(9)] for k in range(500)]
    assert model.decode(pa.array(loose, pa.list_(pa.int32()))).to_pylist() == [lib.decode(ids) for ids in loose]


def test_byte_ids_equal_the_library():
    from tokenizers import Tokenizer

    end = "<|endoftext|>"
    added = [f"a {end} b", end, f"{end}{end} x", f"in{end}side a  {end}", f"x {end}\n", "<|endoftext", f" {end}"]
    lib, texts = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), made_up_texts() + added
    known = packing.added_tokens(tokenizer("byte_bpe_50k.json"))
    ids, bounds = packing.byte_tokens(pa.array(texts), tokenizer("byte_bpe_50k.tiktoken"), 0, known)
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == lib.encode(text, add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("seed", range(40))
def test_plans_place_each_piece_once_without_gaps(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(5, 60))
    counts = np.append(0, rng.integers(0, 8, capacity))
    plan = packing.plan_sequences(counts, capacity)
    held: dict[int, list] = {}
    for size in range(1, capacity + 1):
        for n in range(counts[size]):
            row = max(k for k in range(len(plan.length)) if plan.length[k] == size and plan.first[k] <= n)
            ahead = n - plan.first[row]
            held.setdefault(plan.sequence[row] + ahead // plan.each[row], []).append((plan.offset[row] + ahead % plan.each[row] * size, size))
    assert len(held) == plan.sequences
    for pieces in held.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= capacity


def test_documents_are_cut_and_packed_whole(spark):
    rows = [(1, "word " * 3000, "x"), (2, None, "x"), (2, None, "x"), (3, "short", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    out = packing.packing_table(docs, tokenizer("byte_bpe_50k.tiktoken")).toPandas()
    assert sorted(out[out.doc_id == 1].length)[1:] == [2048] * (len(out[out.doc_id == 1]) - 1)
    assert (out[out.doc_id == 2].length == 1).all() and len(out[out.doc_id == 2]) == 2
    assert packing.packing_table(docs.limit(0), tokenizer("byte_bpe_50k.tiktoken")).count() == 0


def test_digests_equal_the_library_and_separate_passes(spark):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    lib = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["two words", "", None, " a  b ", "é\n漢字 \x00", "x" * 3000, "two words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    passes = {r.doc_id: r for r in piece_tokens.decode_ids(piece_tokens.encode_texts(docs, path), path).collect()}
    got = {r.doc_id: r for r in piece_tokens.token_digests(docs, path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = lib.encode(text or "") + [lib.eos_id()]
        assert passes[i].ids == ids and passes[i].decoded == lib.decode(ids)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(got[i]) == (i, len(ids), digest(" ".join(map(str, ids))), digest(lib.decode(ids)))
