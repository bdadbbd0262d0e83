import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salescope.llm.language_id import (
    _sample_training_texts,
    fit_language_classifier,
    identify_languages,
)
from tests.llm.corpora import (
    SYLLABLES,
    preserves_conflicting_columns,
    make_edge_case_rows,
    make_random_text,
)


def make_labelled_table(
    n_rows: int, first_seed: int = 0, wrong_share: float = 0
) -> pa.Table:
    """Generate texts in three languages, mislabelling each with probability `wrong_share`."""
    rng, rows = random.Random(first_seed), []
    for seed in range(first_seed, first_seed + n_rows):
        language, wrong_language = rng.sample(sorted(SYLLABLES), 2)
        label = wrong_language if rng.random() < wrong_share else language
        rows.append(
            {
                "text": make_random_text(rng.randint(5, 60), seed, language),
                "lang": label,
            }
        )
    return pa.Table.from_pylist(rows)


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_language_classifier(spark.createDataFrame(make_labelled_table(300)))


def accuracy_and_confidence(classifier, table: pa.Table) -> tuple[float, float]:
    probabilities = classifier.probabilities(table["text"].combine_chunks())
    predicted = np.array(classifier.languages)[probabilities.argmax(axis=1)]
    return (predicted == table["lang"].to_pylist()).mean(), probabilities.max(
        axis=1
    ).mean()


def test_classifies_held_out_texts_correctly(classifier):
    accuracy, confidence = accuracy_and_confidence(
        classifier, make_labelled_table(200, 10_000)
    )
    assert accuracy == 1 and confidence > 0.95


def test_confidence_matches_accuracy_when_labels_are_noisy(spark):
    model = fit_language_classifier(
        spark.createDataFrame(make_labelled_table(3000, wrong_share=0.2))
    )
    accuracy, confidence = accuracy_and_confidence(
        model, make_labelled_table(2000, 10_000, 0.2)
    )
    assert accuracy > 0.75 and confidence == pytest.approx(accuracy, abs=0.06)


def test_confidence_stays_high_with_small_training_set(spark):
    model = fit_language_classifier(spark.createDataFrame(make_labelled_table(21)))
    assert accuracy_and_confidence(model, make_labelled_table(100, 10_000))[1] > 0.95


def test_identify_languages_handles_edge_cases(odd_docs, classifier):
    rows = identify_languages(
        odd_docs.withColumn("SCORE", F.lit("old")), classifier
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_rows()
    )
    assert preserves_conflicting_columns(rows)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and row.rejected == (row.score < 0.9)
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    predictions = {row.doc_id: (row.lang_pred, row.rejected) for row in rows}
    assert predictions[50] == predictions[21] == ("aa", False) and predictions[110] == (
        "bb",
        False,
    )
    assert predictions[51][1], "a text of unseen subwords must be rejected"


def test_untrained_classifier_rejects_only_texts_without_letters(odd_docs):
    untrained = fit_language_classifier(
        odd_docs.withColumn("lang", F.lit(None).cast("string"))
    )
    for row in identify_languages(odd_docs, untrained).collect():
        assert row.lang_pred == "und" and row.rejected != any(
            map(str.isalpha, row.text or "")
        )


def test_training_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    table = make_labelled_table(600)
    labelled_df = spark.createDataFrame(pa.concat_tables([table, table.slice(0, 300)]))
    sample, repartitioned_sample = (
        _sample_training_texts(df, max_documents=90, max_bytes=15_000, seed=0)
        .toArrow()
        .sort_by("text")
        for df in (labelled_df, labelled_df.repartition(5))
    )
    texts = sample["text"].to_pylist()
    assert (
        10 < len(set(texts)) == len(texts) <= 90
        and len("".join(texts).encode()) <= 15_000
    )
    assert set(sample["lang"].to_pylist()) == set(SYLLABLES)
    assert sample == repartitioned_sample
