"""Tokenizer alignment against a plain version that walks through each text's bytes."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from papergraph.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_pieces_of_a_merge_find_all_common_ends():
    rng = np.random.default_rng(1)
    for n, m in ((0, 0), (0, 5), (1, 1), (400, 3), (3, 400), (500, 700)):
        a, b = (np.sort(rng.choice(900, k, replace=False)) for k in (n, m))
        for work in (1, 2, 7, 64, 5000):
            at_a, at_b = alignment.piece_starts(a, b, work)
            assert all(np.diff(at_a + at_b)[:-1] == work)
            in_a, in_b = alignment.common_ends(a, b, work)
            assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def expected(rows):
    """(tokens of A, tokens of B, groups) of each text, by comparing running byte counts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    letters = alignment.byte_letters()
    out = []
    for key, text in rows:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            out.append((key, 0, 0, []))
            continue
        groups, at_a, at_b, i, j = [([], [])], 0, 0, 0, 0
        while i < len(ids_a) or j < len(ids_b):
            if at_a <= at_b and i < len(ids_a):
                groups[-1][0].append(ids_a[i])
                at_a += len(bytes_a[i])
                i += 1
            else:
                groups[-1][1].append(ids_b[j])
                at_b += len(bytes_b[j])
                j += 1
            if at_a == at_b:
                groups.append(([], []))
        out.append((key, len(ids_a), len(ids_b), groups[:-1]))
    return out


@pytest.mark.parametrize("empty", [False, True])
def test_alignment_equals_a_walk_through_the_bytes(spark, docs, doc_rows, no_docs, empty):
    definitions = [open(f, "rb").read() for f in FILES]
    odd = ["▁ in text", "it's  two   spaces \n\n tabs\t\tx ", " ", "\n", "a  b   c", "<|endoftext|> </s><s> <0x0A>", "é 日本語 🙂‍🙂",
           "nul \x00 byte", "\x1c  x", "tail  ", "\r\nline\r\n"]
    rows = [] if empty else [(r[0], r[1]) for r in doc_rows] + [(1000 + i, t) for i, t in enumerate(odd)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    texts, links = alignment.align_tokens(table, *definitions)
    right = expected(rows)
    counts = Counter((g[0][-1], g[1][-1]) for *_, groups in right for g in groups)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = []
    for key, n_a, n_b, groups in right:
        found = [counts[g[0][-1], g[1][-1]] for g in groups]
        best = sum(n == most[g[1][-1]] for n, g in zip(found, groups))
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        want.append((key, n_a, n_b, len(groups), len(groups), best, sum(found), shown))
    assert sorted(map(str, map(tuple, texts.collect()))) == sorted(map(str, want))
    assert {(r.a, r.b): r.links for r in links.collect()} == dict(counts)
