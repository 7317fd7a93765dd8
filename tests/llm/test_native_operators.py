"""Quality ledger, source mixing and decontamination against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from papergraph.llm import decontaminate, mixing, quality


def _words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def _measured(text):
    words, text = _words(text), text or ""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in quality.SYMBOLS),
            len(lines) - len(set(lines)), len(covered))


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))


def test_measurements_match_plain_counts(docs, doc_rows):
    found = quality.rule_ledger(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert _sorted(map(tuple, found.collect())) == _sorted([(r[0], *_measured(r[1])) for r in doc_rows])


def test_policies_read_the_stored_bits(docs, no_docs):
    ledger = quality.rule_ledger(docs)
    failing = ledger.where(~quality.passes(quality.BASE_POLICY)).count()
    assert failing == ledger.where("n_words < 50 OR 2 * n_repeat_words > n_words").count() > 0
    effects = {r["rule"]: r for r in quality.ablation(ledger, quality.BASE_POLICY).collect()}
    assert effects["few_words"]["fails"] == ledger.where("n_words < 50").count()
    assert effects["few_words"]["only"] == ledger.where("n_words < 50 AND 2 * n_repeat_words <= n_words").count()
    kept = quality.keep_good(docs, quality.BASE_POLICY)
    assert kept.columns == docs.columns and kept.count() == docs.count() - failing
    assert quality.rule_ledger(no_docs).count() == 0


def test_mix_reaches_targets_and_repeats_itself(docs, no_docs):
    found = mixing.mix_sources(docs, block_words=16, shard_words=5000)
    rows = found.collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r.size for r in rows)
    taken, target, size = Counter(), {}, {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    assert all(abs(taken[s] - target[s]) <= 16 for s in target)
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6 * sum(size.values())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(
        docs.repartition(5), block_words=16, shard_words=5000).collect()))
    assert mixing.mix_sources(no_docs).count() == 0


def test_capped_targets_share_the_excess(spark):
    sources = spark.createDataFrame([("a", 100, 1.0), ("b", 10, 2.0), ("c", 90, 1.0)],
                                    "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.targets(sources).collect()}
    assert found == {"a": 85.0, "b": 30.0, "c": 85.0}


def test_apportionment_gives_blocks_to_highest_quotients(spark):
    shares = [50.0, 31.0, 12.0, 4.0, 2.0, 1.0, 0.0]
    cells = spark.createDataFrame([(i, s) for i, s in enumerate(shares)], "cell int, share double")
    for house in (1, 7, 40, 1001):
        seats = [0] * len(shares)
        for _ in range(house):
            seats[max(range(len(shares)), key=lambda i: (shares[i] / (2 * seats[i] + 1), -i))] += 1
        found = mixing.apportion(cells, ["cell"], F.col("share"), F.lit(house), [])
        assert [r.blocks for r in found.orderBy("cell").collect()] == seats


def test_contamination_matches_a_scan_of_all_windows(spark, docs, doc_rows, no_docs):
    texts = [r[1] for r in doc_rows if r[1]]
    long = [t for t in texts if len(t.split()) > 60]
    items = [(1, " ".join(long[0].split()[5:40]).upper()), (2, "one"), (3, None), (4, ""), (10, long[1].replace(" ", ", ")),
             (10, "word1 word2"), (None, " ".join(long[2].split()[:14])), (7, "absent words only")]
    table = spark.createDataFrame(items, "item_id int, text string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))

    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i:i + 13])].add(item)
    expected = []
    for row in doc_rows:
        w, hit, ids = words(row[1]), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    ids |= {str(x) for x in windows[tuple(w[i:i + n])] if x is not None}
        expected.append((row[0], len(w), len(hit), len(ids), sha256(",".join(sorted(ids)).encode()).hexdigest(),
                         bool(hit) and 20 * len(hit) >= len(w)))
    for block in (5, 1000):  # several broadcasts, and one
        found = decontaminate.contamination(docs, table, block_windows=block).drop("text_key")
        assert _sorted(map(tuple, found.collect())) == _sorted(expected)
    clean = decontaminate.drop_contaminated(docs, table)
    assert clean.columns == docs.columns and clean.count() == sum(not e[5] for e in expected)
    assert decontaminate.contamination(no_docs, table).count() == 0
    assert decontaminate.contamination(docs, table.limit(0)).where("contaminated").count() == 0


def test_applied_mix_repeats_whole_rows_as_often_as_the_mix_takes_them(docs, doc_rows, no_docs):
    taken = {r.text_key: r for r in mixing.mix_sources(docs).collect()}
    result = mixing.apply_mix(docs)
    assert result.columns == docs.columns and mixing.apply_mix(no_docs).count() == 0
    found = Counter(map(tuple, result.collect()))
    assert set(found) <= set(map(tuple, doc_rows)) and all((r[1] or "").split() for r in found)
    whole = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r[1])) * n for r, n in found.items())
    asked = sum(r.taken for r in taken.values())
    longest = max(r.size for r in taken.values())
    assert abs(whole - asked) <= longest  # only documents at the ends of a quota are rounded
