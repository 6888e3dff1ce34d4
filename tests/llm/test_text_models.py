"""Quality, language and language-model scores: held-out accuracy and odd texts."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aeolus.llm import language, lm_scoring, quality
from aeolus.llm.frames import stored

ODD = [None, "", " ", "123 !!", "x" * 100_000, "字"]


@pytest.fixture(scope="module")
def folder(sf01):
    return sf01


def test_quality_is_right_on_held_out_documents(spark, folder):
    found = quality.document_quality(spark, folder).join(stored(spark, folder, "labels"), "doc_id").where("held_out").toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.97 and found["score"].between(0, 1).all()


def test_language_is_right_on_held_out_documents(spark, folder):
    found = language.document_languages(spark, folder).join(stored(spark, folder, "documents"), "doc_id").where("held_out").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.97 and found["score"].between(0, 1).all()


def test_only_texts_without_a_language_are_rejected(spark, folder):
    docs = stored(spark, folder, "documents").select("doc_id", "text", "lang").where("text RLIKE '[a-z]'")
    rng = np.random.default_rng(5)
    # Random letters, made up for this test.
    noise = [(-1 - i, "".join(rng.choice([*"abcdefghijklmnopqrstuvwxyz     "], 500)), None) for i in range(50)]
    kept = language.with_known_language(docs.union(spark.createDataFrame(noise, docs.schema))).select("doc_id").toPandas()["doc_id"]
    assert (kept < 0).sum() == 0 and len(kept) >= 0.999 * docs.count()


def test_target_reads_like_the_target(spark, folder):
    found = lm_scoring.document_scores(spark, folder).join(stored(spark, folder, "labels"), "doc_id").toPandas()
    good, bad = found[found.quality == 1].score.to_numpy(), found[found.quality == 0].score.to_numpy()
    assert np.mean(good[:, None] < bad[None]) > 0.8


def test_losses_equal_a_plain_count(spark):
    """Two documents: each is scored by the other's words alone."""
    docs = spark.createDataFrame([(1, "a b a b c"), (2, "a b d")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in lm_scoring.score_documents(docs, docs.where("doc_id = 1")).collect()}
    share = lambda n: (n + 1) / (5 + 3 + 1)  # words, different words, and one for all others
    after = lambda pair, before, alone: (pair + lm_scoring.PRIOR * alone) / (before + lm_scoring.PRIOR)
    wanted = -np.log([share(2), after(2, 2, share(2)), after(0, 2, share(0))]).mean()
    assert found[2]["target_loss"] == pytest.approx(wanted, rel=1e-9)
    assert found[2]["background_loss"] == pytest.approx(wanted, rel=1e-9)
    # Without its only document the target model knows no word.
    assert found[1]["target_loss"] > found[1]["background_loss"]


def test_every_word_and_pair_has_its_own_count(spark):
    """More different words and pairs than a small table has places, against plain dictionaries."""
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.2, 400) % 1_000_000) for _ in range(3000)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = lm_scoring.score_documents(docs, docs.where("doc_id % 3 = 0")).toPandas().set_index("doc_id")
    words, pairs = defaultdict(Counter), defaultdict(Counter)
    for i, text in enumerate(texts):
        own = text.split()
        for model in ["background", "target"][:1 + (i % 3 == 0)]:
            words[model].update(own)
            pairs[model].update(zip(own, own[1:]))
    assert len(words["background"]) > 1 << 16
    for i, text in enumerate(texts[:200]):
        own = text.split()
        mine, my_pairs = Counter(own), Counter(zip(own, own[1:]))
        vocabulary = len(words["background"]) - sum(words["background"][w] == n for w, n in mine.items())
        for model in ("target", "background"):
            counted = model == "background" or i % 3 == 0
            one = lambda w: words[model][w] - counted * mine[w]
            two = lambda *pair: pairs[model][pair] - counted * my_pairs[pair]
            places = words[model].total() - counted * len(own) + vocabulary + 1
            alone = [(one(w) + 1) / places for w in own]
            after = [(two(a, b) + lm_scoring.PRIOR * share) / (one(a) + lm_scoring.PRIOR) for a, b, share in zip(own, own[1:], alone[1:])]
            assert found.loc[i, f"{model}_loss"] == pytest.approx(-np.log([alone[0], *after]).mean(), rel=1e-9)


def test_twins_see_each_other(spark):
    """A text that occurs twice is less of a surprise than one of the same make that occurs once."""
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 5000, 80)) for _ in range(200)]
    docs = spark.createDataFrame([*enumerate(texts + texts[:50])], "doc_id long, text string")
    found = lm_scoring.score_documents(docs, docs.limit(0)).toPandas().set_index("doc_id").background_loss
    assert max(found[i] for i in [*range(50), *range(200, 250)]) < min(found[i] for i in range(50, 200))
    assert all(found[i] == pytest.approx(found[200 + i]) for i in range(50))


def test_odd_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([*enumerate(ODD), (1, "")], "doc_id long, text string")
    docs = docs.selectExpr("*", "CAST(NULL AS string) AS lang", "1 AS score", "2 AS place", "3 AS in_target")
    labels = spark.createDataFrame([(4, 1), (5, 0), (3, None)], "doc_id long, quality int")
    for rows in (docs, docs.limit(0)):
        assert quality.good_documents(rows, labels).columns == docs.columns
        scored = lm_scoring.score_documents(rows, labels).toPandas()
        assert len(scored) == rows.count() and np.isfinite(scored["score"]).all()
        assert quality.good_documents(rows, labels.limit(0)).count() == rows.count()
        kept = {r["doc_id"] for r in language.with_known_language(rows).collect()}  # no lang to learn from
        assert kept == ({4, 5} if rows is docs else set())
    model = language.train([("the and of", "en"), ("der und die", "de"), (None, "en"), ("12", "en")])
    found = spark.createDataFrame(pd.DataFrame({"text": ODD})).select(language.language(F.col("text"), model).alias("f")).select("f.*").collect()
    assert [r["lang_pred"] == "und" for r in found] == [True] * 4 + [False] * 2


def plain_margin(weights, text):
    """Weighted mean of a text's words, pairs and repeats, one at a time."""
    own = [int(h) for h in quality.word_hashes(text)]
    found = own + [((a * 0x9E3779B1) ^ (b * 0x85EBCA77)) & 0xFFFFFFFF for a, b in zip(own, own[1:])]
    found += [int(quality.REPEAT) for a, b in zip(own, own[1:]) if a == b]
    places = [((h * 0xC2B2AE3D) & 0xFFFFFFFF) >> (32 - quality.BITS) for h in found]
    return places, sum(quality.SCALE * weights.get(p, 0.0) / len(places) for p in places) if places else 0.0


def test_quality_equals_a_plain_regularised_leader():
    rows = [("good clean words here", 1), ("bad bad spam spam !!", 0), ("clean words again", 1), ("spam now !!", 0), (None, 1)] * 3
    z, n = defaultdict(float), defaultdict(float)
    weight = lambda i: -np.sign(z[i]) * max(abs(z[i]) - 0.02, 0) / ((1 + n[i] ** 0.5) / 1.0 + 0.01)
    for _ in range(4):
        for text, label in rows:
            places, _ = plain_margin({}, text)
            values = Counter(places)
            shares = {i: quality.SCALE * c / len(places) for i, c in values.items()} | {"bias": 1.0}
            own = {i: weight(i) for i in shares}
            error = 1 / (1 + np.exp(-sum(own[i] * v for i, v in shares.items()))) - label
            for i, v in shares.items():
                g = error * v
                z[i] += g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) * own[i]
                n[i] += g * g
    model, weights = quality.train(rows), {i: weight(i) for i in [*z] if i != "bias"}
    for text in ("clean spam words", "bad bad", "unheard of", None):
        margin = weight("bias") + plain_margin(weights, text)[1]
        assert model.score(text) == pytest.approx(1 / (1 + np.exp(-margin)), rel=1e-4)


def test_language_chances_equal_a_plain_convolution():
    model = language.train([("the cat and the dog " * 30, "en"), ("der hund und die katze " * 30, "de"), ("le chat et le chien " * 30, "fr")] * 5)
    for text in ("the dog", "und die katze " * 40, "é"):
        chances = []
        for window in language.windows(text):
            hidden = []
            for table in model.tables:
                answers = [[sum(table[k, window[at + k], f] for k in range(len(table))) for at in range(len(window) - len(table) + 1)]
                           for f in range(language.FILTERS)]
                hidden += [max(own) for own in answers]
            scores = np.maximum(np.array(hidden) + model.bias, 0) @ model.dense
            chances.append(np.exp(scores) / np.exp(scores).sum())
        (name,), (score,) = model.predict([text])
        assert name == model.languages[int(np.mean(chances, axis=0).argmax())] and score == pytest.approx(np.mean(chances, axis=0).max(), rel=1e-4)


def test_few_known_languages_reject_no_clean_text(spark):
    texts = ["the cat and the dog sat on the mat", "der hund und die katze sind da", "où est le chat", "el perro y el gato"]
    docs = spark.createDataFrame([(i, texts[i % 4] * 5, ("en", "de", "fr", "es")[i % 4] if i < n else None) for n in (12,) for i in range(60)],
                                 "doc_id long, text string, lang string")
    assert language.with_known_language(docs).count() == 60
