"""Tests that spaced seeds find the same overlaps as a brute-force search over all alignments."""

import random
import re
from itertools import combinations

import pytest

from crewlens.llm import queries
from crewlens.llm.decontamination import SpacedSeeds, flag_contaminated
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import SCHEMAS, documents, prose, read_stored_rows, replace_words
from tests.sample_data import create_dataframe


def overlaps(text: str, item: str) -> bool:
    words, item_words = (re.findall(r"\w+", part.lower()) for part in (text, item))
    for shift in range(-len(item_words), len(words)):
        matches = [
            0 <= shift + i < len(words) and words[shift + i] == w
            for i, w in enumerate(item_words)
        ]
        if any(sum(matches[start : start + 13]) >= 11 for start in range(len(matches))):
            return True
    return False


def collect_contamination_flags(
    spark, texts: list[str], items: list[str]
) -> list[tuple]:
    benchmark_df = create_dataframe(spark, SCHEMAS["benchmark"], enumerate(items))
    flagged_df = flag_contaminated(documents(spark, texts), benchmark_df)
    return [row[1:] for row in sorted(collect_rows(flagged_df))]


@pytest.mark.parametrize("joins", ["like_a_cluster", "nothing_is_small"])
def test_flags_for_perturbed_passages_match_brute_force(spark, request, joins):
    request.getfixturevalue(joins)
    rng = random.Random(1)
    items = [prose(seed, 24) for seed in range(3)]
    texts = []
    for seed in range(100, 250):
        perturbed_words = replace_words(
            rng.choice(items), rng.sample(range(24), rng.randint(0, 8))
        ).split()
        passage = " ".join(perturbed_words[rng.randint(0, 6) : rng.randint(15, 24)])
        texts.append(
            f"{prose(seed, rng.choice([0, 20]))} {passage} {prose(-seed, seed % 2 * 9)}"
        )
    expected = [any(overlaps(text, item) for item in items) for text in texts]
    assert 30 < sum(expected) < 120
    assert [
        contaminated
        for contaminated, *_ in collect_contamination_flags(spark, texts, items)
    ] == expected


def test_tolerates_two_substitutions_but_not_three(spark):
    item = " ".join(f"w{index}" for index in range(13))
    substitutions = [
        positions for size in (2, 3) for positions in combinations(range(13), size)
    ]
    flags = collect_contamination_flags(
        spark, [replace_words(item, positions) for positions in substitutions], [item]
    )
    assert [contaminated for contaminated, *_ in flags] == [
        len(positions) == 2 for positions in substitutions
    ]


def test_spans_short_items_and_text_boundaries(spark):
    long_item = prose(1, 30)
    short_item = "one two three four five six seven"
    tiny_item = "yes it is"
    fragments = long_item.split()[:10], long_item.split()[10:20]
    texts = [
        f"Some words first: {replace_words(long_item, [9]).upper()} and {short_item}",
        f"{short_item}!",
        f"{replace_words(short_item, [6])} {tiny_item}",
        *map(" ".join, fragments),
    ]
    clean = (False, 0, None, None, None)
    expected = [(True, 2, 0, 3, 33), (True, 1, 1, 0, 7), clean, clean, clean]
    assert (
        collect_contamination_flags(
            spark, texts, [long_item, short_item, tiny_item, long_item]
        )
        == expected
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("111111",))


def test_query_flags_documents_containing_benchmark_items(spark, corpus):
    def normalize(text: str | None) -> str:
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    items = [
        normalize(text) for (text,) in read_stored_rows(corpus, "benchmark", "text")
    ]
    expected = [
        (doc_id, any(item in normalized_text for item in items if item.count(" ") >= 5))
        for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text")
        for normalized_text in [normalize(text)]
    ]
    flagged_df = queries.benchmark_contamination(spark, corpus)
    assert_same_rows(flagged_df.select("doc_id", "contaminated"), expected)
