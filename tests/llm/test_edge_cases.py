"""Odd rows, empty tables and plain versions of what the operators count.

All texts here are made up for the tests.
"""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from chirpflow.llm import (byte_bpe, jaccard_join, license_scan, quality_rules, sequence_packing, shard_tree, toxicity,
                           vector_links)
from tests.llm.test_operators import documents, prose


def _plain_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_metrics_match_a_plain_version(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "a b c a b c a", "\x85 \xa0#", prose(rng, 90), "same line\n" * 60]
    texts += ["".join(rng.choice("ab# \n\t*é") for _ in range(rng.randint(1, 400))) for _ in range(150)]
    got = {r.doc_id: tuple(r)[1:] for r in quality_rules.quality_report(documents(spark, texts)).collect()}
    assert {i: row[:6] for i, row in got.items()} == {i: _plain_metrics(t) for i, t in enumerate(texts)}
    assert not any(row[6] for row in got.values() if row[5]) and got[5][6]
    assert {r.text for r in quality_rules.keep_good(documents(spark, texts)).collect()} == {texts[i] for i, row in got.items() if row[6]}


def test_groups_match_plain_shingle_sets(spark):
    rng = random.Random(9)
    passage = prose(rng, 55)  # in most texts, which are otherwise unrelated
    texts = [f"{prose(rng, rng.randint(1, 80))} {passage} {prose(rng, rng.randint(1, 80))}" for _ in range(120)]
    texts += [t.replace(t.split()[3], "other", 1).upper() for t in texts[:60]] + [None, " ", "one two", "ONE\ttwo"]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    label = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 85 * len(a | b)]
    for _ in texts:
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_groups(documents(spark, texts), 4, 85).collect()}
    assert len(links) > 40 and got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_toxic_words_in_any_script_and_stretched_without_end(spark):
    rng = random.Random(5)
    bad = ["grumbold", "злюкан"]  # invented insults
    texts = [prose(rng, 40) + (f" {bad[i // 4 % 2]} " + prose(rng, 5) if i % 4 == 0 else "") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.train(documents(spark, texts), labels)
    for toxic in ("so злюкан,", "gr" + "u" * 5000 + "mbold"):
        assert model.score(toxic) >= toxicity.THRESHOLD
    assert model.score("незлюкан words") < toxicity.THRESHOLD


def test_rows_move_only_where_weights_change(spark):
    tree = shard_tree.even_tree(2, 2, 2)
    docs = documents(spark, [f"t{i}" for i in range(2000)])
    rows = shard_tree.assign_shards(docs, tree, shard_tree.with_new_shard(tree, 8)).collect()
    again = {r.doc_id: r.shard for r in shard_tree.assign_shards(docs.orderBy(F.desc("doc_id")), tree, tree).collect()}
    assert again == {r.doc_id: r.shard for r in rows}
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {8}


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    tokens = byte_bpe.TokenColumns(spark, byte_bpe.default_rank_file())
    tree = shard_tree.even_tree(2, 2, 2)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (none.select(tokens.encode(F.col("text"))), vector_links.vector_links(vectors), quality_rules.quality_report(none),
                   jaccard_join.jaccard_groups(none), sequence_packing.pack_sequences(none), license_scan.license_labels(none),
                   shard_tree.assign_shards(none, tree, tree)):
        assert result.count() == 0
