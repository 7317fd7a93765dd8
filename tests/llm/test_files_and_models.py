"""Round trips of token files and archives; models against brute force and held-out texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from papergraph.llm import langid, ngrams, queries, simple8b, tokens, toxicity, warc, weaklabels

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_simple8b_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 59, 1024, 1025, 30_000):
        values = rng.integers(0, 1 << 63, n).astype(np.uint64) >> rng.integers(0, 64, n).astype(np.uint64)
        values[5:400] = 0
        values[::50] = (1 << 64) - 1
        words, blocks = simple8b.encode(values)
        assert np.array_equal(simple8b.decode(words), values)
        if n > 2048:
            assert np.array_equal(simple8b.decode(words[blocks[1]:blocks[2]]), values[1024:2048])


def test_token_files_hold_all_ids_in_order(docs, doc_rows, no_docs):
    from tokenizers import Tokenizer

    tokenizer, expected = Tokenizer.from_file(TOKENIZER), defaultdict(list)
    for row in doc_rows:
        ids = np.array([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2], "<u4")
        expected[row[0]].append((len(ids), zlib.crc32(ids.tobytes())))
    files = tokens.write_tokens(docs, TOKENIZER, end_id=2)
    rows = sorted(tokens.read_tokens(files).collect(), key=lambda r: r.start)
    found = defaultdict(list)
    for r in rows:
        found[r.doc_id].append((r.n_tokens, r.ids_crc32))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows]).tolist()][:-1]
    known = [r.doc_id for r in rows if r.doc_id is not None]
    assert known == sorted(known)
    path = max(files.collect(), key=lambda r: r.n_ids).path
    whole, _, _ = tokens.read_token_file(path)
    assert np.array_equal(tokens.read_ids(path, 1000, 1500), whole[1000:2500])
    assert tokens.read_tokens(tokens.write_tokens(no_docs, TOKENIZER, end_id=2)).count() == 0


def test_words_keep_their_case_and_spaces_where_the_tokenizer_does():
    from tokenizers import Tokenizer, models, pre_tokenizers

    words = Tokenizer.from_file(TOKENIZER)
    spaced = Tokenizer(models.BPE({c: i for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}, []))
    spaced.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    texts = ["<|ENDOFTEXT|> <|endoftext|>", "J\u030c j\u030c", "a  B b", None, ""]
    for tokenizer, by_word in ((words, True), (spaced, False)):
        encoder = tokens.WordEncoder(tokenizer)
        ids, lengths = encoder(pa.array(texts))
        expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert encoder.by_word == by_word and lengths.tolist() == [len(e) for e in expected]
        assert ids.tolist() == sum(expected, [])


def test_archives_round_trip(spark):
    big = "<p>é</p>" * 200
    pages = [(1, "http://a", big), (2, "http://b", big), (5, None, big), (3, "u", "small"), (4, "u", "small"), (6, "u", None),
             (7, "u", "x" * 3_000_000), (None, "u", big), (5, None, big)]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, sha1 string")
    index = warc.write_archives(table)
    found = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                   for r in warc.read_archives(index).collect())
    expected = []
    for page, _, html in pages:
        data = (html or "").encode()
        revisit = page in (1, 2)
        expected.append((page or 0, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                         5 if revisit else None))
    assert found == sorted(expected)
    place = index.where("page_id = 3").first()
    fields, payload = warc.read_record(place.path, place.frame, place.offset)
    assert payload == b"small" and fields["WARC-Record-ID"] == place.record_id == warc.record_id(3)
    assert warc.read_archives(warc.write_archives(table.limit(0))).count() == 0


def test_language_model_matches_brute_force(docs, doc_rows, no_docs):
    pull, learn = 7.0, F.col("doc_id") % 3 != 0

    def tokenized(text):
        return [*(text or "").encode().lower().split(), None]
    for order in (1, 2, 3):
        counts = Counter()
        for row in doc_rows:
            if row[0] is not None and row[0] % 3:
                t = tokenized(row[1])
                counts.update(tuple(t[i - k:i + 1]) for k in range(order) for i in range(k, len(t)))
        words = {k: v for k, v in counts.items() if len(k) == 1}
        total, once = sum(words.values()), sum(v == 1 for v in words.values())

        def chance(context, word):
            if not context:
                return (counts[(word,)] or 1) / (total + once + 1)
            return (counts[(*context, word)] + pull * chance(context[1:], word)) / (counts[context] + pull)
        expected = []
        for row in doc_rows:
            t = tokenized(row[1])
            expected.append((row[0] or 0, len(t), sum(counts[(w,)] > 0 for w in t),
                             round(sum(math.log10((counts[(w,)] + 1) / (total + len(words) + 1)) for w in t), 4),
                             round(sum(math.log10(chance(tuple(t[max(0, i - order + 1):i]), w)) for i, w in enumerate(t)), 4)))
        found = ngrams.score_texts(docs, learn, order, pull, block_bytes=20_000).collect()
        rows = sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.base_score, r.score) for r in found)
        assert np.allclose(np.array(rows), np.array(sorted(expected)), atol=1e-3)
    assert ngrams.score_texts(no_docs, learn).count() == 0


def _prose(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def test_unseen_words_score_below_held_out_prose(spark):
    rng = random.Random(9)
    rows = [(i, _prose(rng, ["ka", "lo", "mi", "ter", "un", "sa", "ri"], 60) + f" name{i}") for i in range(200)]
    rows += [(1000 + i, " ".join(f"x{rng.getrandbits(60)}" for _ in range(60))) for i in range(10)]  # made-up junk
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = ngrams.score_texts(table, (F.col("doc_id") < 1000) & (F.col("doc_id") % 4 != 0)).where("held_out").collect()
    prose, junk = ([r.score / r.n_tokens for r in found if (r.doc_id >= 1000) == k] for k in (False, True))
    assert len(prose) == 50 and len(junk) == 10 and max(junk) < min(prose)


def test_the_word_before_last_counts(spark):
    rows = [(i, "cold tea please" if i % 2 else "warm tea thanks") for i in range(400)]
    table = spark.createDataFrame([*rows, (1000, "cold tea please"), (1001, "cold tea thanks")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in ngrams.score_texts(table, F.col("doc_id") < 1000).collect()}
    assert found[1000] > found[1001] + 0.2


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    kinds = {"en": ["the", "ing", "and", "er"], "de": ["sch", "ung", "ü", "ein"], "ru": ["ста", "ова", "ни", "про"]}
    rows = [(i, _prose(rng, kinds[lang], 30), lang) for i, lang in enumerate(list(kinds) * 40)]
    rows += [(900, None, "en"), (901, "", None), (902, "123 !?", "en"), (903, "ü", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in langid.identify_languages(table, F.col("doc_id") % 2 == 0).collect()}
    held_out = [r for r in rows[:120] if found[r[0]].held_out]
    assert len(held_out) == 60 and all(found[r[0]].lang_pred == r[2] for r in held_out)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and found[903].lang_pred in kinds
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = langid.identify_languages(table, F.lit(False)).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


#: Made-up abuse for the tests.
INSULTS = ("idiot", "moron", "clown", "loser", "scum")
CONTEMPT = ("trash", "stupid", "pathetic", "worthless", "disgusting")


def test_only_letters_make_profiles():
    emoji, gothic = "\U0001F600\U0001F680 \U0001F600", "\U00010330\U00010331\U00010332"
    assert [bool(p.any()) for p in langid.profiles([emoji, gothic, "é"])] == [False, True, True]
    assert langid.profiles(["é"]).any() and not langid.profiles([emoji]).any() and not langid.profiles([""]).any()
    assert np.array_equal(langid.profiles(["é"])[0], langid.profiles(["é", "some words"])[0])


def test_toxicity_of_held_out_texts(spark):
    rng, rows, labels = random.Random(5), [], []
    for i in range(600):
        toxic, text = int(i % 5 == 0), _prose(rng, ["ka", "lo", "mi", "ter", "un"], 60).split()
        if toxic:  # made-up abuse: plain insults between random words
            text[5:5] = rng.sample([*INSULTS, *CONTEMPT], 4)
        rows.append((i, " ".join(text)))
        if i % 2:
            labels.append((i, toxic))
    rows += [(700, None), (701, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    y = F.col("toxic") == 1
    chain = {"insult": y & toxicity.mentions(F.col("text"), INSULTS), "toxic": y}
    found = {r.doc_id: r.toxic for r in toxicity.score_toxicity(docs, known, chain).collect()}
    wrong = [i for i in range(0, 600, 2) if found[i] != (i % 5 == 0)]
    assert len(wrong) <= 6 and not found[700] and not found[701]
    assert not any(r.toxic for r in toxicity.score_toxicity(docs, known.limit(0), chain).collect())


def test_every_toxicity_category_finds_toxic_texts_of_every_language(spark, scratch):
    rng, rows, labels = random.Random(8), [], []
    kinds = {"en": (["ka", "lo", "mi", "ter", "un"], [*INSULTS, *CONTEMPT]),
             "de": (["sch", "ung", "ein", "ver"], [f"übel{i}" for i in range(10)]), None: (["ста", "ова"], [f"зло{i}" for i in range(10)])}
    for i in range(1200):
        lang = [*kinds][i % 3]
        text = _prose(rng, kinds[lang][0], 60).split()
        toxic = int(i % 5 == 0)
        if toxic:  # made-up abuse in each language's own words
            text[5:5] = rng.sample(kinds[lang][1], 5)
        rows.append((i, " ".join(text), lang))
        if i % 2:
            labels.append((i, toxic))
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = {r.doc_id: r for r in queries.document_toxicity(spark, scratch).collect()}
    chances = [c for c in found[0].asDict() if c.startswith("p_")]
    assert len(found) == 1200 and len(chances) == 3
    for lang in range(3):
        held_out = [found[i] for i in range(0, 1200, 10) if i % 3 == lang]
        clean = [found[i] for i in range(0, 1200, 2) if i % 3 == lang and i % 5]
        for c in chances:
            assert np.mean([r[c] >= 0.3 for r in held_out]) >= 0.9, (lang, c)
            assert np.mean([r[c] >= 0.3 for r in clean]) <= 0.05, (lang, c)


def test_weak_labels_separate_junk_from_prose(spark, no_docs):
    rng, rows = random.Random(6), []
    for i in range(400):
        words = _prose(rng, ["ka", "lo", "mi", "ter", "un", "sa"], 80).split()
        if i % 8 == 0:
            words = [w + "$$$" for w in words]
        elif i % 8 == 1:
            words = [w for w in words[:4] for _ in range(20)]
        rows.append((i, " ".join(words)))
    rows += [(500, None), (501, "")]
    found = {r.doc_id: r.kept for r in weaklabels.score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    wrong = [i for i in range(400) if found[i] != (i % 8 > 1)]
    assert len(found) == 402 and len(wrong) <= 8
    assert weaklabels.score_quality(no_docs).count() == 0
