"""Test the CRF language tagger: inference against brute-force enumeration, and accuracy on unseen text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from labstrata.llm.crf import LANE_WORDS, forward_backward
from labstrata.llm.language import LanguageTagger
from labstrata.llm.queries import document_languages
from tests.builders import bag
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    generate_sentence,
    words,
)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    languages = ["aa"] * 200 + ["bb"] * 30 + ["cc"] * 3
    texts = [generate_sentence(rng, 80, language) for language in languages]
    return LanguageTagger.fit(
        create_documents_df(spark, [*texts, None, "x"], lang=[*languages, "zz", None]),
        max_rows=90,
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = [1, 4, 2, 5, 3] * 10
    scores = rng.normal(size=(3, sum(lengths)))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    is_start = np.zeros(sum(lengths), bool)
    for start, stop in pairwise(np.cumsum([0, *lengths])):
        is_start[start], positions = True, np.arange(start, stop)
        paths = list(product(range(3), repeat=stop - start))
        weights = np.exp(
            [
                scores[path, positions].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, positions] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    posterior = forward_backward(scores, transitions, is_start)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.transitions == pytest.approx(transition_counts)


def test_evidence_propagates_across_lanes_with_strong_self_transitions():
    scores = np.zeros((2, 10 * LANE_WORDS))
    scores[1, 5 * LANE_WORDS] = np.log(9)
    posterior = forward_backward(
        scores, 30 * np.eye(2), np.arange(10 * LANE_WORDS) == 0
    )
    assert posterior.marginals[1] == pytest.approx(0.9)


def test_identifies_common_and_rare_languages_in_unseen_text(spark, tagger, chance):
    languages = list(SYLLABLES) * 10
    result_df = tagger.identify(
        create_documents_df(
            spark,
            [generate_sentence(chance, 8, language).upper() for language in languages],
        )
    )
    assert collect_by_doc_id(result_df, "lang_pred") == languages
    assert min(collect_by_doc_id(result_df, "score")) > 0.7


def test_tags_mixed_language_text_and_resolves_ambiguous_words_from_context(
    spark, tagger, chance
):
    segment_specs = [
        ("aa", 30, "ne"),
        ("bb", 8, "ne"),
        ("cc", 6, "да"),
        ("aa", 6, "ne"),
    ]
    segments = [
        [*words(chance, count, lang), middle, *words(chance, count, lang)]
        for lang, count, middle in segment_specs
    ]
    mixed_df = create_documents_df(spark, ["; 42 «".join(map(" ".join, segments))])
    [tagged] = collect_by_doc_id(tagger.tag_words(mixed_df), "words")
    expected = [
        (word, lang)
        for segment, (lang, *_) in zip(segments, segment_specs)
        for word in segment
    ]
    assert [entry["word"] for entry in tagged] == [word for word, _ in expected]
    assert sum(entry["lang"] != lang for entry, (_, lang) in zip(tagged, expected)) <= 2
    assert tagged[len(segments[0]) + 8]["lang"] == "bb" and tagged[30]["lang"] == "aa"
    [summary] = bag(tagger.identify(mixed_df), "lang_pred", "score", "n_switches")
    assert summary == ("aa", pytest.approx(74 / 104, abs=0.05), 3)


def test_learned_self_transitions_outweigh_language_switches(tagger):
    assert tagger.languages.tolist() == ["aa", "bb", "cc"] and len(tagger.lexicon) > 50
    assert tagger.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_only_texts_without_letters_are_undetermined(spark, tagger):
    result_df = tagger.identify(
        create_documents_df(spark, [None, "", "12 ?! 😀 ½", "\u0301", "日本語", "q"])
    )
    assert [lang == "und" for lang in collect_by_doc_id(result_df, "lang_pred")] == [
        True
    ] * 4 + [False] * 2
    assert collect_by_doc_id(result_df, "score")[:4] == [0] * 4


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = create_documents_df(spark, ["some words"], lang=[None])
    assert bag(LanguageTagger.fit(docs_df).identify(docs_df), "lang_pred", "score") == {
        ("und", 0.0): 1
    }


def test_save_and_load_preserves_predictions(spark, tagger, chance, tmp_path):
    tagger.save(spark, str(tmp_path / "model"))
    docs_df = create_documents_df(spark, [generate_sentence(chance, 5, "bb")])
    assert bag(
        LanguageTagger.load(spark, str(tmp_path / "model")).identify(docs_df)
    ) == bag(tagger.identify(docs_df))


def test_held_out_accuracy_on_sample_corpus(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = (
        document_languages(spark, small_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert (
        len(held_out) > 20
        and np.mean([row.lang == row.lang_pred for row in held_out]) > 0.95
    )
