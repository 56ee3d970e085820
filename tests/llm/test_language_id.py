"""Language guesses: accuracy on texts kept out of training, and odd texts."""

import random

import numpy as np
from rows import as_dict, documents

from canopy.llm import language_id

# Made-up languages: words put together from the syllables of each.
SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["ösch", "der", "ung"], "cc": ["ção", "que", "dos"], "dd": ["ла", "ни", "ко"],
             "ee": ["sha", "wri", "the"], "ff": ["zy", "prz", "ska"], "gg": ["漢字", "仮名", "文"]}


def made_up(rng, language, words):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def labelled(spark, rng, languages, count):
    rows = [(made_up(rng, name, rng.randint(1, 30)), name) for name in languages for _ in range(count)]
    return spark.createDataFrame([*rows, (None, "aa"), ("ka lo mi", None), ("", "bb")], "text string, lang string").repartition(3)


def test_held_out_texts_and_odd_ones(spark):
    rng = random.Random(4)
    for languages in (["aa", "bb", "ee"], list(SYLLABLES)):
        model = language_id.fit(language_id.labelled_sample(labelled(spark, rng, languages, 60)))
        truth = [name for name in languages for _ in range(40)]
        odd = [None, "", " 12 ½ ² _!", "\n", "KA-LO 7 MI", made_up(rng, "bb", 60_000)]
        texts = [made_up(rng, name, 4) for name in truth] + odd
        found = as_dict(language_id.identify(documents(spark, texts, score="clash", lang_pred="clash"), model))
        assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found.values())
        assert np.mean([found[k].lang_pred == name for k, name in enumerate(truth)]) > 0.97
        assert [found[len(truth) + k].lang_pred for k in range(len(odd))] == ["und", "und", "und", "und", "aa", "bb"]


def test_a_wrong_bit_is_outvoted_and_a_mixture_is_ambiguous(spark):
    rng = random.Random(5)
    model = language_id.fit(language_id.labelled_sample(labelled(spark, rng, ["aa", "bb", "cc", "ee"], 60)))
    text = made_up(rng, "cc", 30)
    for bit in range(model.code.shape[1]):
        broken = language_id.LanguageModel(model.names, model.code, model.table.copy(), model.typical)
        broken.table[bit] *= -1
        assert broken.guess(text)[0] == "cc"
    mixtures = [model.guess(made_up(rng, "aa", 30) + " " + made_up(rng, "ee", words)) for words in range(60)]
    assert not model.guess(text)[2] and not mixtures[0][2] and any(ambiguous for _, _, ambiguous in mixtures)


def test_codewords_differ_in_many_bits():
    for count in (2, 3, 5, 6, 20, 100):
        code = language_id.codewords(count)
        apart = [(a != b).sum() for k, a in enumerate(code) for b in code[:k]]
        assert min(apart) >= max(1, code.shape[1] // 5) and all(len(set(bit)) == 2 for bit in code.T)


def test_few_or_no_known_languages(spark):
    texts = documents(spark, ["a b", "", None])
    for languages, expected in (([], "und"), (["xx"], "xx")):
        known = spark.createDataFrame([("a b c", name) for name in languages], "text string, lang string")
        found = as_dict(language_id.identify(texts, language_id.fit(language_id.labelled_sample(known))))
        assert [found[k].lang_pred for k in range(3)] == [expected, "und", "und"]
    assert language_id.identify(texts.limit(0), language_id.train([], np.zeros((0, language_id.BUCKETS)))).count() == 0
