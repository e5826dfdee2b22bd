"""Token alignment and prefix encoding against plain loops over the tokenizers' own output; texts are made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from rigscope.llm import alignment, prefix_encoding
from rigscope.llm.tokens import tokenizer_path

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
LONG = "\n".join(f"Über word{i * i % 977}, naïve  tokenization of 漢字 {i}." for i in range(700))
TEXTS = [None, "", " ", "  two", "a", "One <|endoftext|> two </s> <0x0A>", "a▁b", "tail  ", LONG, LONG, "don't\t\r\n \n x", "🙂 é \x00 \x1c."]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated and missing ids, and a column named like a result."""
    return spark.createDataFrame([(None if i == 4 else i // 2, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, groups string")


def plain_alignment(texts):
    from sentencepiece import SentencePieceProcessor

    a, b = Tokenizer.from_file(tokenizer_path(A)), SentencePieceProcessor(model_file=tokenizer_path(B))
    a.encode_special_tokens = True
    spelling, counts, found = prefix_encoding.text_codec(tokenizer_path(A)).spelling, Counter(), []
    for text in texts:
        x, y = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        pieces = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y]
        if b"".join(pieces) != f" {text}".encode():
            x, y, pieces = [], [], []
        ends = [np.cumsum([len(p) for p in side]).tolist() for side in ([spelling[i] for i in x], pieces)]
        i = j = 0
        links, groups, group = [], [], ([], [])
        while i < len(x):
            links.append((x[i], y[j]))
            end_a, end_b = ends[0][i], ends[1][j]
            if end_a <= end_b:
                group[0].append(x[i])
                i += 1
            if end_b <= end_a:
                group[1].append(y[j])
                j += 1
            if end_a == end_b:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                group = ([], [])
        counts.update(links)
        found.append((len(x), len(y), ";".join(groups), len(groups), links))
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    return [(n_a, n_b, n_groups, len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links), groups)
            for n_a, n_b, groups, n_groups, links in found]


@pytest.mark.parametrize("piece_ends, max_pairs", [(1 << 15, 1 << 21), (64, 1 << 21), (7, 300)])
def test_alignment_equals_a_plain_merge(docs, piece_ends, max_pairs):
    got = alignment.align(docs, tokenizer_path(A), tokenizer_path(B), piece_ends, max_pairs).collect()
    assert sorted(tuple(row)[1:] for row in got) == sorted(plain_alignment(TEXTS))
    assert sorted(str(row.doc_id) for row in got) == sorted(str(row.doc_id) for row in docs.collect())


def test_alignment_of_no_texts(docs):
    assert alignment.align(docs.where("false"), tokenizer_path(A), tokenizer_path(B)).count() == 0
    assert [row.n_a for row in alignment.align(docs.where("text is null"), tokenizer_path(A), tokenizer_path(B)).collect()] == [0]


def test_merge_path_cuts_the_merge_evenly():
    rng = np.random.default_rng(4)
    a, b = (np.unique(rng.integers(1, 500, n)) for n in (200, 90))
    diagonals = np.arange(1, len(a) + len(b))
    for d, i, j in zip(diagonals, *alignment.merge_path(a, b, diagonals)):
        assert i + j - d in (0, 1) and max([*a[:i], *b[:j]]) < min([*a[i:], *b[j:], 1000])


def test_ids_by_prefix_equal_the_library(spark, docs):
    path = tokenizer_path(A)
    codec, whole = prefix_encoding.TextCodec(path), Tokenizer.from_file(path)
    rng = np.random.default_rng(5)
    tokens = np.array([text for text in whole.get_vocab() if text.isascii()])
    texts = ["".join(rng.choice(tokens, n)).replace("Ġ", " ") for n in rng.integers(1, 9, 3000)] + ["a" * 5000, "ab " * 3000, "՘࢏ x"] + [t or "" for t in TEXTS]
    ids = [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]
    encoded = codec.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoded] == ids
    assert codec.decode(encoded) == texts
    some = [rng.integers(0, 50_300, n) for n in rng.integers(0, 9, 1000)]  # most are no valid UTF-8 or unknown
    assert codec.decode([x.astype("<u4").tobytes() for x in some]) == [whole.decode(x.tolist(), skip_special_tokens=False) for x in some]
    back = prefix_encoding.decode(prefix_encoding.encode(docs, path), path)
    assert sorted((str(r.doc_id), r.text) for r in back.collect()) == sorted((str(r.doc_id), r.text or "") for r in docs.collect())
    assert prefix_encoding.encode(docs.where("false"), path).count() == 0


def test_tokens_that_no_merge_reaches_are_left_out():
    # "bc" merges before "ab", so "abc" from "ab" and "c" never comes out.
    trie = prefix_encoding.TokenTrie({"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}, [("b", "c"), ("a", "b"), ("ab", "c")])
    assert dict(trie.encode(["abc", "ab", "aab", "bcab"])) == {"abc": [0, 3], "ab": [4], "aab": [0, 4], "bcab": [3, 4]}
