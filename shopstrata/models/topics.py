"""Discover complaint topics from the full vocabulary, entirely in Spark.

Each complaint sentence is reduced to a key term: the unigram or bigram that best distinguishes
complaints from other reviews. This removes filler in any language without a stop word list.
Reviewers often rephrase the same complaint, so key terms that co-occur in adjacent sentences more
often than chance are merged into topics. Topics are then merged the same way until convergence.
"""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.sql import number
from shopstrata.functions.text import words
from shopstrata.models.comments import TERMS
from shopstrata.operators.components import connected_components
from shopstrata.operators.frames import derive, observe_metrics, project, summarize
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.running import add_running_totals, top_n_per_group
from shopstrata.plans.layers import open_layers
from shopstrata.plans.marts import LOW_SCORE, scored_reviews
from shopstrata.runtime import ScratchSpace, materialize

_TERMS_PER_TOPIC_NAME = 5


def _extract_key_terms(reviews: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Select each complaint sentence's top-scoring ``term`` among those at least twice as likely in complaints."""
    sentences = reviews.selectExpr(
        "*", r"posexplode(split(message, '[.!?;\\n]+')) AS (place, sentence)"
    )
    sentences = derive(sentences, words=words("sentence", min_length=3)).filter(
        "size(words) > 0"
    )
    sentences, observation = observe_metrics(
        project(sentences, "review_id", "place", "is_complaint", terms=TERMS),
        odds="(count_if(is_complaint) + 1) / (count_if(NOT is_complaint) + 1)",
    )
    occurrences = project(
        scratch.keep(sentences),
        "review_id",
        "place",
        "is_complaint",
        term="explode(terms)",
    )
    expected = f"count_if(NOT is_complaint) * {number(observation.get['odds'])}"
    term_counts = summarize(
        occurrences, ["term"], seen="count_if(is_complaint)", expected=expected
    )
    candidates = term_counts.filter("seen > 0 AND seen >= 2 * expected")
    candidates = scratch.keep(
        project(candidates, "term", evidence="seen * ln(seen / (expected + 0.5))")
    )
    # Break ties by ranking bigrams of two discriminative words first and bigrams with filler last.
    tokens = derive(candidates, word="explode(split(term, ' '))")
    tokens = lookup_join(tokens, project(candidates, word="term", tells="1"), "word")
    term_scores = summarize(
        tokens, ["term", "evidence"], purity="sum(coalesce(tells, -1))"
    )
    scored_occurrences = lookup_join(
        occurrences.filter("is_complaint"), term_scores, "term", "inner"
    )
    return summarize(
        scored_occurrences,
        ["review_id", "place"],
        term="max(struct(evidence, purity, term)).term",
    )


def _link_related_topics(sentences: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Link each topic to the more frequent topic whose adjacent co-occurrence most exceeds chance.

    Links point only to more frequent topics, so a rare term cannot merge two distinct topics.
    """
    with_next = derive(
        sentences, next="lead(theme) OVER (PARTITION BY review_id ORDER BY place)"
    )
    pairs = with_next.filter("next IS NOT NULL").selectExpr(
        "stack(2, theme, next, next, theme) AS (theme, other)"
    )
    pair_counts, observation = observe_metrics(
        summarize(pairs, ["theme", "other"], met="count(*)"),
        total="coalesce(sum(met), 1)",
    )
    pair_counts = scratch.keep(pair_counts)
    marginals = summarize(pair_counts, ["theme"], size="sum(met)")
    pair_stats = lookup_join(
        lookup_join(pair_counts, marginals, "theme"),
        project(marginals, other="theme", other_size="size"),
        "other",
    )
    with_expected = derive(
        pair_stats, chance=f"size * (other_size / {observation.get['total']})"
    )
    significant_pairs = with_expected.filter(
        "met - chance > 2 * sqrt(chance) AND (other_size, other) > (size, theme)"
    )
    return summarize(
        significant_pairs, ["theme"], other="max(struct(met - chance, other)).other"
    )


def _assign_topics(key_terms: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign each sentence a topic (``theme``), identified by one of the topic's terms."""
    sentences = scratch.keep(derive(key_terms, theme="term"))
    while not (
        links := scratch.keep(_link_related_topics(sentences, scratch))
    ).isEmpty():
        components = project(
            connected_components(links, "theme", "other"), "component", theme="node"
        )
        relabelled = derive(
            lookup_join(sentences, components, "theme"),
            theme="coalesce(component, theme)",
        )
        sentences = scratch.keep(relabelled.drop("component"))
    return sentences


def _build_topic_names(sentences: DataFrame) -> DataFrame:
    """Build each topic's ``name`` from its most frequent terms, dropping those below 10% of the top count."""
    term_counts = summarize(sentences, ["theme", "term"], n="count(*)")
    top_terms = top_n_per_group(
        term_counts, ["theme"], "n DESC, term", _TERMS_PER_TOPIC_NAME
    )
    top_terms = derive(top_terms, most="max(n) OVER (PARTITION BY theme)").filter(
        "10 * n >= most"
    )
    return summarize(
        top_terms,
        ["theme"],
        name="array_join(sort_array(collect_list(struct(position, term))).term, ', ')",
    )


def review_topics(
    spark: SparkSession, data_dir: str, min_reviews: int = 5
) -> DataFrame:
    """Discover recurring complaint topics and label each complaint with its dominant topic.

    A complaint is a low-scored review with a message. Topics must occur in at least ``min_reviews``
    complaints, and are numbered by size and named by their most frequent terms. The dominant topic
    covers the most sentences, with ties going to the rarer one. Unmatched complaints get topic 0, 'other'.
    """
    reviews = scored_reviews(open_layers(spark, data_dir))
    reviews = project(
        reviews,
        "review_id",
        "review_score",
        is_complaint=LOW_SCORE,
        message="review_comment_message",
    )
    with ScratchSpace(spark) as scratch:
        reviews = scratch.keep(reviews.filter("message IS NOT NULL"))
        sentences = _assign_topics(_extract_key_terms(reviews, scratch), scratch)

        sentence_counts = summarize(
            sentences, ["review_id", "theme"], sentences="count(*)"
        )
        recurring = summarize(sentence_counts, ["theme"], reviews="count(*)").filter(
            f"reviews >= {min_reviews}"
        )
        topics = add_running_totals(
            recurring.join(_build_topic_names(sentences), "theme"),
            [],
            ["-reviews", "theme"],
            topic="1",
        )
        candidates = lookup_join(sentence_counts, topics, "theme", "inner")
        dominant_topics = summarize(
            candidates, ["review_id"], best="max(struct(sentences, topic, name))"
        )
        labelled_complaints = reviews.filter("is_complaint").join(
            dominant_topics, "review_id", "left"
        )
        labels = {
            "topic": "int(coalesce(best.topic, 0))",
            "theme": "coalesce(best.name, 'other')",
        }
        return materialize(
            project(labelled_complaints, "review_id", "review_score", **labels)
        )
