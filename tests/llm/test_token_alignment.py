"""Token alignment against a plain version that uses the public libraries."""

import collections
import hashlib
import json
import os

import numpy as np
import pytest

from tessera.llm import token_alignment

TEXTS = [
    "The quick brown fox", "the quick brown fox jumps", "", None, " ", "  two  spaces ", "a▁b", "naïve 日本語 😀", "\n\t x",
    "a <|endoftext|> b", "<s> </s> <0x41>", "x" * 3000, "The quick brown fox", "\x00",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def both_token_lists(text):
    """(id, bytes) of each token in both vocabularies, or two empty lists."""
    import sentencepiece
    from tokenizers import Tokenizer

    with open(path("byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = json.load(file)
    spec["added_tokens"] = []
    a, b = Tokenizer.from_str(json.dumps(spec)), sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(c): c for c in plain} | {chr(256 + n): c for n, c in enumerate(c for c in range(256) if c not in plain)}
    if not text:
        return [], []
    left = a.encode(" " + text, add_special_tokens=False)
    left = [(i, bytes(letters[c] for c in t)) for i, t in zip(left.ids, left.tokens)]
    right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    want = (" " + text).encode()
    return (left, right) if b"".join(t for _, t in left) == want == b"".join(t for _, t in right) else ([], [])


def plain_table(texts):
    found = []
    for text in texts:
        a, b = both_token_lists(text)
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[i for (i, _), e in zip(side, at) if low < e <= high] for side, at in zip((a, b), ends)] for low, high in zip([0, *common], common)]
        found.append((len(a), len(b), groups, [(g[0][-1], g[1][-1]) for g in groups]))
    count = collections.Counter(link for *_, links in found for link in links)
    best = collections.defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    for n_a, n_b, groups, links in found:
        spelled = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        digest = hashlib.sha256(spelled.encode()).hexdigest() if groups else ""
        yield n_a, n_b, len(groups), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), digest


def test_alignment_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "SUMMED_TOGETHER", 2)
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(5)
    files = path("byte_bpe_50k.tiktoken"), path("piece_bpe_32k.model")
    out = token_alignment.alignment_table(docs, *files)
    assert sorted(map(tuple, out.collect())) == [(i, *row) for i, row in enumerate(plain_table(TEXTS))]
    assert token_alignment.alignment_table(docs.limit(0), *files).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_each_key_has_its_own_number(n):
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 48, n))
    numbers = token_alignment.PairNumbers(keys)
    assert sorted(numbers.of(keys).tolist()) == list(range(len(keys)))
    with pytest.raises(ValueError):
        numbers.of(np.array([-5]))
