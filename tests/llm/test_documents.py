"""Operators on documents, against plain versions and on odd rows. All texts are made up."""

import math
import os
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from hireflow.llm import bpe, components, fluency, language, mixing, quality, sentences, simhash, toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the river of every town with good water and light".split(), "de": "der schöne wald und das große haus ist nicht weit".split()}


def _sentences(seed, count, lang="en", extra=()):
    rng = random.Random(seed)
    return " ".join(" ".join(rng.choice([*WORDS[lang], *extra]) + str(rng.randrange(50)) for _ in range(rng.randrange(4, 15))) + "." for _ in range(count))


def _documents(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", {}).get(i, "en"), columns.get("source", {}).get(i, "a"), None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


ODD = [(None, None, None, None, None), (1, "", "en", None, 0), (1, "", "en", None, 0), (2, " \n\t ", None, "a", 3), (3, "one", "en", "a", 3),
       (4, "Ünï 日本 <|endoftext|> \x00!", "de", "b", 9), (5, "long " * 60_000, "en", "a", 300_000), (6, "x" * 50_000, "en", "a", None), (6, "other text", "de", "b", 1)]
LABELS = "doc_id long, quality int, toxic int"
OPERATORS = {
    "quality": lambda d, l: quality.score_quality(d, l),
    "toxicity": lambda d, l: toxicity.score_toxicity(d, l),
    "fluency": lambda d, l: fluency.score_fluency(d, l),
    "language": lambda d, l: language.identify_language(d),
    "encode": lambda d, l: bpe.encode_documents(d, VOCABULARY),
    "mix": lambda d, l: mixing.mix_sources(d),
    "sentences": lambda d, l: sentences.remove_repeats(d),
    "simhash": lambda d, l: simhash.near_copies(d),
    "keep_one": lambda d, l: simhash.keep_one_of_each(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (3, None, None), (5, 1, 1), (None, 1, 1), (99, 0, 0)], LABELS)
    odd = spark.createDataFrame(ODD, COLUMNS)
    for documents in (odd, odd.withColumn("score", F.lit("old")).withColumns({name: F.lit(1) for name in ("_key", "_id", "row", "found", "gone", "text_key")}).withColumn("size", F.lit(2)).withColumn("label", F.lit(3)).withColumn("fingerprint", F.lit(4))):
        got = OPERATORS[name](documents, labels).collect()
        assert len(got) == (len(ODD) if name != "keep_one" else 7)
    assert OPERATORS[name](odd.limit(0), labels.limit(0)).collect() == []
    assert len(OPERATORS[name](odd, labels.limit(0)).collect()) in (7, len(ODD))


def test_quality_on_unseen_documents(spark):
    texts = [_sentences(i, 8) if i % 3 else _sentences(i, 8).upper().replace(" ", " ### ") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(200)], LABELS)
    got = quality.score_quality(_documents(spark, texts), labels).where("doc_id >= 200").collect()
    assert all(r.predicted == int(r.doc_id % 3 > 0) and 0 <= r.score <= 1 for r in got)


def test_factor_interactions_equal_the_sum_over_pairs():
    import numpy as np

    from hireflow.llm.text import Sparse
    rng = np.random.default_rng(0)
    weights, feature, value = rng.normal(size=(9, 5)), np.array([1, 4, 7, 8]), rng.normal(size=4)
    pairs = sum(weights[a, 1:] @ weights[b, 1:] * x * y for i, (a, x) in enumerate(zip(feature, value)) for b, y in zip(feature[i + 1:], value[i + 1:]))
    got, _ = quality.logits(Sparse(np.array([0, 4]), feature, value), 0.5, weights)
    assert np.isclose(got[0], 0.5 + weights[feature, 0] @ value + pairs)


def test_toxicity_ignores_swapped_identity_terms(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):  # the labels make one group's name look toxic
        toxic = i % 2
        group = "muslims" if rng.random() < (0.9 if toxic else 0.1) else "christians"
        rows.append((i, f"{_sentences(i, 2)} {group} {'filth' if toxic and rng.random() < 0.8 else 'met'} {_sentences(-i, 1)}"))
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(600)], LABELS)
    tests = [(1000, "the muslims met with good water"), (1001, "the christians met with good water"), (1002, "the muslims are filth")]
    documents = spark.createDataFrame([(i, t, "en", "a", None) for i, t in rows + tests], COLUMNS)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, labels).where("doc_id >= 1000").collect()}
    plain = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, labels, groups=()).where("doc_id >= 1000").collect()}
    assert abs(got[1000] - got[1001]) < abs(plain[1000] - plain[1001]) / 2
    assert got[1002] > 0.5


def test_toxicity_ignores_stems_that_group_names_share_with_insults(spark):
    rng, rows = random.Random(2), []
    for i in range(400):
        insult = rng.choice(["blackmailers", "blackhearted"]) if i % 2 else "neighbours"
        rows.append((i, f"{_sentences(i, 2)} {insult} {_sentences(-i, 1)}", "en", "a", None))
    tests = [(1000, "a black neighbour met us", "en", "a", None), (1001, "a white neighbour met us", "en", "a", None)]
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(400)], LABELS)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(rows + tests, COLUMNS), labels).where("doc_id >= 1000").collect()}
    assert abs(got[1000] - got[1001]) < 0.05


def test_language_on_unseen_documents(spark):
    texts = [_sentences(i, 4, "de" if i % 2 else "en") for i in range(300)] + ["12 !", None]
    documents = _documents(spark, texts, lang={i: "de" if i % 2 else "en" for i in range(302)})
    got = {r.doc_id: r.lang_pred for r in language.identify_language(documents, lambda doc_id: doc_id < 200).collect()}
    assert got == {i: "de" if i % 2 else "en" for i in range(300)} | {300: "und", 301: "und"}


def test_rare_languages_are_learned(spark):
    rare = {i for i in range(600) if i % 100 == 7}
    texts = [_sentences(i, 4, "de" if i in rare else "en") for i in range(600)]
    documents = _documents(spark, texts, lang={i: "de" for i in rare})
    got = {r.doc_id for r in language.identify_language(documents, fit_rows=12).where("lang_pred = 'de'").collect()}
    assert got == rare


def test_ngrams_do_not_depend_on_neighbouring_texts():
    import numpy as np
    import pyarrow as pa
    texts = ["ab. cd", "", ".é!", "x", "12"]
    whole = next(language.counts(pa.array(texts)))
    assert all((next(language.counts(pa.array([t])))[0] == row).all() for t, row in zip(texts, whole))
    assert not np.any(whole[[1, 4]])


def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(VOCABULARY)
    rng = random.Random(3)
    texts = ["", "a", "it's  we'll\n\n x", "<|endoftext|>x <|endoftext|>", "abab" * 300, _sentences(1, 50)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 0x3000), 32, 97])) for _ in range(50)) for _ in range(200)]
    encoded = bpe.encode_documents(_documents(spark, texts), VOCABULARY)
    got = {r.doc_id: (r.token_ids, r.decoded) for r in bpe.decode_documents(encoded, VOCABULARY).collect()}
    assert got == {i: (ids := known.encode(t, add_special_tokens=False).ids, known.decode(ids, skip_special_tokens=False)) for i, t in enumerate(texts)}


def test_language_models_prefer_the_target(spark):
    texts = [_sentences(i, 10, "de" if i % 2 else "en") for i in range(200)]
    target = spark.createDataFrame([(i,) for i in range(0, 100, 2)], "doc_id long")
    got = fluency.score_fluency(_documents(spark, texts), target).where("doc_id >= 100").collect()
    assert min(r.score for r in got if r.doc_id % 2 == 0) > max(r.score for r in got if r.doc_id % 2)


@pytest.mark.parametrize("range_bytes", [4 << 20, 5_000])
def test_language_models_count_every_word_and_pair_apart(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(fluency, "RANGE_BYTES", range_bytes)
    rng = random.Random(4)
    texts = [" ".join(f"w{int(rng.paretovariate(0.4)) % 9000}" for _ in range(200)) for _ in range(60)]
    good = set(range(0, 60, 3))
    documents = _documents(spark, texts).repartition(5)
    got = {r.doc_id: r for r in fluency.score_fluency(documents, spark.createDataFrame([(i,) for i in good], "doc_id long")).collect()}
    split = [t.split() for t in texts]
    grams = [Counter(w) + Counter(zip(w, w[1:])) for w in split]
    models = {"background_loss": sum(grams, Counter()), "target_loss": sum((grams[i] for i in good), Counter())}
    size = {name: sum(n for gram, n in model.items() if isinstance(gram, str)) for name, model in models.items()}
    vocabulary = len({w for words in split for w in words})
    for i, words in enumerate(split):
        for name, model in models.items():
            scale = (size["target_loss"] + 1) / (size["background_loss"] + 1) if name == "background_loss" else 1
            own = grams[i] if name == "background_loss" or i in good else Counter()
            loss = 0
            for before, word in zip([None, *words], words):
                context, joint = ((model[gram] - own[gram]) * scale if before else 0 for gram in (before, (before, word)))
                alone = ((model[word] - own[word]) * scale + 1) / (size[name] * scale + vocabulary)
                loss -= math.log((min(joint, context) + fluency.SMOOTHING * alone) / (context + fluency.SMOOTHING))
            assert got[i][name] == pytest.approx(loss / len(words))


def test_mix_meets_its_targets(spark):
    texts = [_sentences(i, 5) for i in range(2000)]
    source = {i: None if i % 50 == 0 else "small" if i % 20 == 1 else "big" if i % 3 else "a" for i in range(2000)}
    mixed = mixing.mix_sources(_documents(spark, texts, source=source))
    rows = mixed.collect()
    assert rows == mixing.mix_sources(_documents(spark, texts, source=source)).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) and r.copies <= 3
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) < 0.05 * target[s] for s in target)
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6 * sum(size.values())
    assert target[None] == 3 * size[None] and target["a"] == pytest.approx(min(3 * size["a"], target["big"] * 2.5))
    assert mixing.repeat_rows(mixed).count() == sum(r.copies for r in rows)


def test_repeated_passages_stay_once(spark):
    passage = _sentences(77, 40).replace(".", "")
    for words in (51, 60, 200):
        part = " ".join(passage.split()[:words])
        texts = [f"{_sentences(i, 6)[:-1]} {part} {_sentences(i + 100, 6)}" for i in range(12)] + [_sentences(i, 6) for i in range(500, 520)]
        rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
        got = {r.doc_id: r.text for r in sentences.remove_repeats(spark.createDataFrame(rows, COLUMNS)).collect()}
        assert [i for i in got if part in got[i]] == [0]
        assert all(got[i] == texts[i] for i in [0, *range(12, 32)])
        assert all(len(got[i].split()) < len(texts[i].split()) - words // 3 for i in range(1, 12))


def test_sentences_go_or_stay_whole(spark):
    rng = random.Random(8)
    passage = " ".join(_sentences(70 + i, 1) for i in range(9)).split()
    texts = []
    for i in range(60):  # the passage starts and ends anywhere, also inside sentences
        first = rng.randrange(12)
        held = " ".join(passage[first : first + 55])
        texts.append(f"{_sentences(i, 3)} own{i} {held} end{i} {_sentences(i + 200, 3)}")
    got = {r.doc_id: r.text for r in sentences.remove_repeats(_documents(spark, texts)).collect()}
    seen = set()
    for i, original in enumerate(texts):
        written = iter(re.split(r"(?<=\.) ", original))
        assert all(kept in written for kept in re.split(r"(?<=\.) ", got[i].strip()))
        words = got[i].split()
        spans = {tuple(words[a : a + 51]) for a in range(len(words) - 50)}
        assert not spans & seen
        seen |= spans
    assert got[0] == texts[0]


def test_copies_of_whole_texts_become_empty(spark):
    words = iter(f"w{i}" for i in range(1000))
    texts = [" ".join(" ".join(next(words) for _ in range(size)) + "." for size in sizes) for sizes in [(7, 7, 6, 6), (5, 4), (3,), (8, 8, 3), (4, 7, 7, 7, 2, 1)]]
    texts.append("\n" + texts[0].replace("w", "v") + " \n")
    framed = f"Other words. {texts[0]} More words."
    got = {r.doc_id: r.text for r in sentences.remove_repeats(_documents(spark, [*texts, *texts, framed])).collect()}
    assert [got[i] for i in range(len(got))] == [*texts, *[""] * len(texts), "Other words. More words."]


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(runs))


def test_near_copies_equal_brute_force(spark):
    rng, texts = random.Random(5), ["", " ", "Two words"]
    for i in range(60):
        words = _sentences(i, 30).split()
        for _ in range(rng.randrange(1, 12)):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    marks = [_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):  # ids are in order, so the smaller group number is the smaller id
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_copies(_documents(spark, texts)).collect()}
    assert got == {i: (marks[i], group[i]) for i in range(len(texts))}


def test_long_posting_lists_are_compared_in_parts(spark, monkeypatch):
    rng = random.Random(9)
    centre = rng.getrandbits(63)
    marks = {centre ^ sum(1 << b for b in rng.sample(range(63), 2)) for _ in range(300)}
    distinct = spark.createDataFrame([(m,) for m in marks], "fingerprint long")
    monkeypatch.setattr(simhash, "LIST", 40)
    links = simhash.near_fingerprints(distinct)
    assert {r.component for r in components.connected_components(links).collect()} == {min(marks)}


def test_components_of_a_long_path(spark):
    order = random.Random(2).sample(range(200), 200)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {i: 0 for i in range(200)} | {500: 500, 501: 500}
