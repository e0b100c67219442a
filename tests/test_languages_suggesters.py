"""Words per language, learned languages and compared tag suggesters against plain-Python statements."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from brute import APOSTROPHES, parse, score, tokens
from data_folder import data_root
from pyspark.sql import functions as F

from tagsift.operators import languages
from tagsift.operators.articles import prepare_articles
from tagsift.operators.suggesters import compare_suggesters
from tagsift.plans.queries import label_article_language_query
from tagsift.sources.tables import read_articles, read_stop_words, read_world_articles


def language_of(lang):
    return re.split("[-_]", (lang or "").strip())[0].lower() or None


def letters(text):
    text = text.lower()
    for a in APOSTROPHES:
        text = text.replace(a, "'")
    kept = "".join(c for c in text if c in "' \t\n\x0b\x0c\r" or unicodedata.category(c)[0] in "LM")
    return re.sub("[ \t\n\x0b\x0c\r]+", " ", kept)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_by_language(spark, folder):
    folder = f"{data_root()}/{folder}"
    articles, stop_words = read_world_articles(spark, folder), read_stop_words(spark, folder)
    stops = {r.word.lower() for r in stop_words.collect() if r.word is not None}
    total, rows, df, size = Counter(), Counter(), Counter(), Counter()
    for r in articles.collect():
        if r.text is None or r.tags is None:
            continue
        lang, cleaned = language_of(r.lang), letters(r.text)
        words = Counter([] if cleaned == " " else cleaned.rstrip(" ").split(" "))
        for tag in parse(r.tags)[0]:
            size[lang] += 1
            for word, n in words.items():
                if lang != "en" or word not in stops:
                    key = lang, None if tag is None else tag.lower(), word
                    total[key] += n
                    rows[key] += 1
                    df[lang, word] += 1
    found = languages.score_by_language(prepare_articles(articles, keep=["lang"]), stop_words).collect()
    assert found and {(r.language, r.tag, r.word): r.total_count for r in found} == dict(total)
    ranks = defaultdict(list)
    for r in found:
        key = r.language, r.tag, r.word
        idf = math.log((size[r.language] + 1) / (df[r.language, r.word] + 1))
        assert r.total_tfidf == (pytest.approx(total[key] / rows[key] * idf) if idf else None)
        ranks[r.language, r.tag].append(r)
    for group in ranks.values():
        by_count = sorted(group, key=lambda r: (-r.total_count, r.word))
        assert [r.count_rank for r in by_count] == list(range(1, len(group) + 1))
        scored = sorted((r for r in group if r.total_tfidf is not None), key=lambda r: r.tfidf_rank)
        assert [r.tfidf_rank for r in scored] == list(range(1, len(scored) + 1))
        assert all(a.total_tfidf >= b.total_tfidf - 1e-6 for a, b in zip(scored, scored[1:]))


def test_letters_and_declared_languages(spark):
    rows = spark.createDataFrame([("L’été 2021 à Łódź", " DE-XA"), ("a b", "pt_XA"), ("", "  "), (None, None)], "text string, lang string")
    found = rows.select(languages.clean_letters(F.col("text")), languages.declared_language(F.col("lang"))).collect()
    assert [tuple(r) for r in found] == [("l'été à łódź", "de"), ("ab", "pt"), ("", None), (None, None)]


def test_languages_learned_from_text(spark):
    labelled = label_article_language_query(spark, f"{data_root()}/sf0.1")
    texts = {r.article_id: r.text for r in read_world_articles(spark, f"{data_root()}/sf0.1").collect() if r.text is not None}
    rows = labelled.collect()
    assert len(rows) == len(texts) and {r.article_id for r in rows} == set(texts)
    by_text = defaultdict(set)
    for r in rows:
        by_text[texts[r.article_id]].add(r.language)
        assert (r.language is None) == (not any(c.isalpha() for c in texts[r.article_id]))
    assert all(len(found) == 1 for found in by_text.values())
    shares = languages.language_accuracy(labelled).collect()
    assert len(shares) == 7 and all(r.share >= 0.9 for r in shares)


def test_no_declared_language(spark):
    rows = spark.createDataFrame([(1, "some text", None)], "article_id long, text string, declared string")
    model = languages.fit_languages(rows)
    assert [tuple(r) for r in languages.label_languages(model, rows).collect()] == [(1, None, None)]


def test_suggesters_compared(spark):
    folder = f"{data_root()}/sf0.01"
    articles, stop_words = read_articles(spark, folder), read_stop_words(spark, folder)
    stops = [r.word for r in stop_words.collect() if r.word is not None]
    rows = [(r.article_id, r.text, r.tags) for r in articles.collect()]
    trained = score([r for r in rows if r[0] % 10], stops)
    test = {}
    for article, text, raw in rows:
        tags = {t.lower() for t in parse(raw)[0] or [] if t is not None}
        if article % 10 == 0 and text is not None and tags:
            test[article] = set(tokens(text, stops)), tags
    tops = {"count": {}, "tfidf": {}}
    for name, ranks in (("count", trained["count_rank"]), ("tfidf", trained["tfidf_rank"])):
        for (tag, word), rank in ranks.items():
            if rank <= 10 and tag is not None:
                value = trained["stats"][tag, word][0] if name == "count" else trained["tfidf"][tag, word]
                tops[name].setdefault(tag, {})[word] = value
    tagged = Counter(t.lower() for _, t, _ in trained["tagged"] if t is not None)
    commonest = sorted(tagged, key=lambda t: (-tagged[t], t))[:3]
    expected = {}
    for name in ("count", "tfidf", "frequent"):
        suggested, labelled, correct = Counter(), Counter(), Counter()
        for words, tags in test.values():
            best = commonest
            if name != "frequent":
                scores = {t: sum(v for w, v in top.items() if w in words) for t, top in tops[name].items()}
                best = sorted((t for t in scores if scores[t] > 0), key=lambda t: (-round(scores[t], 6), t))[:3]
            suggested.update(best)
            labelled.update(tags)
            correct.update(tags & set(best))
        for tag in suggested.keys() | labelled.keys():
            expected[name, tag] = suggested[tag], labelled[tag], correct[tag]
    found = compare_suggesters(articles, stop_words).collect()
    assert test and {(r.ranking, r.tag): (r.suggested, r.labelled, r.correct) for r in found} == expected
    assert all(r.precision == (r.correct / r.suggested if r.suggested else None) for r in found)
    assert all(r.recall == (r.correct / r.labelled if r.labelled else None) for r in found)
