"""Similar words against a full comparison, and neighbours that do meet in the texts."""

from collections import Counter, defaultdict

import numpy as np

from chirpflow.operators import embeddings
from chirpflow.sources.tables import read_table


def test_nearest_words_match_a_full_comparison(spark):
    points = np.random.default_rng(4).normal(size=(300, 6)).round(1)
    points[250:270] = points[0]  # more ties than ranks
    points[299] = 0
    rows = [(f"w{i}", p.tolist()) for i, p in enumerate(points)]
    got = embeddings.nearest_words(spark.createDataFrame(rows, "word string, vector array<float>"), block_words=40)
    unit = points.astype(np.float32).astype(float)
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-300)
    found = {(r.word, r.rank): (r.neighbour, r.similarity) for r in got.collect()}
    assert len(found) == 3000
    for i, near in enumerate(np.round(unit @ unit.T, 9)):
        want = sorted((-s, f"w{j}") for j, s in enumerate(near) if j != i)[:10]
        mine = [found[f"w{i}", rank] for rank in range(1, 11)]
        assert np.allclose([s for _, s in mine], [-s for s, _ in want])
        assert len({w for w, _ in mine}) == 10 and all(abs(near[int(w[1:])] - s) < 1e-6 for w, s in mine)
    assert embeddings.nearest_words(spark.createDataFrame(rows[:2], "word string, vector array<float>")).count() == 2
    assert embeddings.nearest_words(spark.createDataFrame([], "word string, vector array<float>")).count() == 0


def test_similar_words_occur_near_each_other(spark, mid_dir):
    texts = read_table(spark, mid_dir, "corpus_files")
    found = {(r.word, r.rank): r for r in embeddings.similar_words(texts).collect()}
    seen, near = Counter(), defaultdict(set)
    for row in embeddings.sentences(texts).collect():
        seen.update(row.tokens)
        for i, word in enumerate(row.tokens):
            near[word] |= set(row.tokens[max(0, i - 2):i] + row.tokens[i + 1:i + 3])
    assert len(found) == 10 * len(seen)
    for word in seen:
        own = [found[word, rank] for rank in range(1, 11)]
        assert len({r.neighbour for r in own} | {word}) == 11
        assert 1 >= own[0].similarity and own[-1].similarity >= -1
        assert all(a.similarity >= b.similarity for a, b in zip(own, own[1:]))
    assert sum(found[w, 1].neighbour in near[w] for w, _ in seen.most_common(50)) >= 30
