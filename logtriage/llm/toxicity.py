"""Detect toxic passages as maximal-scoring segments of a text's tokens.

1. Each token is scored by its toxic-versus-clean log-odds under a Dirichlet prior (Monroe et al., 2008). A rare
   word form takes the score of its stem if that stem is nearly always toxic.
2. One linear scan finds all maximal-scoring segments (Ruzzo and Tompa, 1999), so a short insult is detected regardless
   of the length of the surrounding text.
3. In ``n`` clean tokens, the number of segments scoring at least ``s`` is Poisson with mean ``K n exp(-lambda s)``
   (Karlin and Altschul, 1990). The resulting Gumbel distribution is fitted on clean texts and gives segment p-values.
4. A text's evidence is the sum of its segments' normalised scores, calibrated to a probability by logistic regression.

Steps 3 and 4 are fitted on leave-one-out counts, so that each training text is scored as if it were unseen.
"""

import math
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtriage.distributed.checkpoints import materialize_as_table
from logtriage.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    offsets_to_run_ids,
    sum_runs,
    to_struct_array,
)
from logtriage.llm.documents import sample_labelled_docs
from logtriage.llm.fitting import fit_logistic, sigmoid
from logtriage.llm.near_copies import downweight_near_duplicates
from logtriage.llm.tallies import count_keys
from logtriage.llm.texts import (
    Keys,
    code_points,
    map_texts,
    span_hashes,
    find_true_runs,
)

# Scores are summed as fixed-point integers, so that rounding never depends on earlier texts in the batch.
_UNITS_PER_NAT = 1 << 16
# Lower-scoring segments are too common to follow the extreme value distribution.
_MIN_SEGMENT_NATS = 1.0
# Minimum penalty for a neutral token, so that distant passages are never merged.
_MIN_DRIFT_NATS = 0.02
# A stem is a prefix of a longer token. Harmless words can share it, so it needs high log-odds to count.
_STEM_LENGTHS = range(3, 8)
_MIN_STEM_NATS = 3.0

_RESULT_TYPE = """score double, evidence double, n_tokens long,
    passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"""


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. At most ``max_training_rows`` labelled documents are used, without truncation.

    The prior adds a pseudocount of ``prior_texts`` texts to every token, split in proportion to class size. A token
    whose log-odds are within ``min_z`` standard errors of zero is neutral; all other tokens in the sample form the
    lexicon. Passages are reported if their p-value is at most ``significance``.
    """

    max_training_rows: int = 50_000
    prior_texts: float = 2.0
    min_z: float = 3.5
    significance: float = 0.01
    seed: int = 0


class Segment(NamedTuple):
    """The token range ``first`` to ``last`` (inclusive), with the cumulative score before and after it."""

    first: int
    last: int
    before: int
    after: int


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``log_odds`` has one value per ``lexicon`` token or stem, then a default for all other tokens."""

    letters: np.ndarray
    lexicon: pd.Index
    log_odds: np.ndarray
    significance: float = 1.0
    segments_per_token: float = 1.0
    decay: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    def assessment(self) -> Column:
        """Score ``text`` and return a (``score``, ``evidence``, ``n_tokens``, ``passages``) struct column."""
        return map_texts(self._assess, _RESULT_TYPE)

    def _assess(self, texts: list[bytes]) -> pa.Array:
        tokens = _Tokens(texts, self.letters)
        (starts, ends), token_offsets = tokens.spans(), tokens.bounds
        token_nats = self.log_odds.take(self.lexicon.get_indexer(tokens.hashes()))
        for token_indices, stems in tokens.stems():
            stem_nats = self.log_odds.take(self.lexicon.get_indexer(stems))
            is_toxic_stem = stem_nats >= _MIN_STEM_NATS
            np.maximum.at(
                token_nats, token_indices[is_toxic_stem], stem_nats[is_toxic_stem]
            )
        quantized_scores = np.rint(token_nats * _UNITS_PER_NAT).astype(np.int64)
        first, last, score_before, score_after = _high_scoring_segments(
            quantized_scores, token_offsets
        ).T
        log_odds = (score_after - score_before) / _UNITS_PER_NAT
        segment_offsets = np.searchsorted(first, token_offsets)
        expected_segments = (
            self.segments_per_token
            * np.diff(token_offsets)[offsets_to_run_ids(segment_offsets)]
        )
        normalised = self.decay * (log_odds - _MIN_SEGMENT_NATS) - np.log(
            expected_segments
        )
        p_value = -np.expm1(-np.exp(-normalised))
        evidence = sum_runs(np.maximum(normalised, 0), segment_offsets)
        significant_indices = np.flatnonzero(p_value <= self.significance)
        passages = to_struct_array(
            start=starts[first], end=ends[last], log_odds=log_odds, p_value=p_value
        ).take(significant_indices)
        return to_struct_array(
            score=sigmoid(self.slope * np.log1p(evidence) + self.intercept),
            evidence=evidence,
            n_tokens=np.diff(token_offsets),
            passages=to_list_array(
                passages, np.searchsorted(significant_indices, segment_offsets)
            ),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``). If there are none, all scores are 0.5.

    Every sampled row is used for training. A token counts once per text, and a passage shared by verified
    near-duplicates counts once in total (see ``near_copies``); otherwise neutral words in a heavily duplicated toxic
    text would score as toxic.
    """
    train_df = downweight_near_duplicates(
        sample_labelled_docs(docs, labels, settings.max_training_rows, settings.seed)
    )
    model, held_out_log_odds = _fit_log_odds(
        train_df.selectExpr("own_text AS text", "label"), settings
    )

    def score_leave_one_out(label: int, **model_params: float) -> DataFrame:
        assessment = replace(
            model, log_odds=held_out_log_odds[label], **model_params
        ).assessment()
        return train_df.where(F.col("label") == label).select(
            "label", "weight", assessment.alias("found")
        )

    token_count, segment_count, total_log_odds = (
        score_leave_one_out(0)
        .selectExpr(
            "nvl(sum(weight * found.n_tokens), 0)",
            "nvl(sum(weight * size(found.passages)), 0)",
            "nvl(sum(weight * aggregate(found.passages.log_odds, 0D, (total, each) -> total + each)), 0)",
        )
        .first()
    )
    # Maximum likelihood estimates. A pseudocount of one keeps them defined when clean texts have no segments.
    gumbel_params = {
        "segments_per_token": (segment_count + 1) / (token_count + 1),
        "decay": (segment_count + 1)
        / (total_log_odds - segment_count * _MIN_SEGMENT_NATS + 1),
    }
    calibration_data = (
        score_leave_one_out(0, **gumbel_params)
        .union(score_leave_one_out(1, **gumbel_params))
        .select("found.evidence", "label", "weight")
        .toArrow()
    )
    evidence, label, weight = [
        column.to_numpy() for column in calibration_data.sort_by("evidence").columns
    ]
    slope, intercept = fit_logistic(np.log1p(evidence), label, weight)
    return replace(
        model,
        significance=settings.significance,
        slope=max(slope, 0.0),
        intercept=intercept,
        **gumbel_params,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` column. Only the text column is read.

    The struct holds the probability ``score`` and all significant ``passages``, in order, as end-exclusive code point
    ranges. A null or empty text has no passages and the lowest score, and long texts are not truncated. Identical
    texts get the same score, and duplicate rows are preserved. Empty input returns no rows.
    """
    return docs.withColumn("toxicity", model.assessment())


def maximal_segments(positive_segments: Iterable[Segment]) -> list[Segment]:
    """Find all maximal-scoring segments of a sequence, given its positive-scoring tokens in order.

    Each segment keeps a back pointer to the nearest earlier one with a lower starting score, which makes the scan linear.
    """
    segments: list[Segment] = []
    back_pointers: list[int] = []
    for segment in positive_segments:
        prev_index = len(segments) - 1
        while True:
            while prev_index >= 0 and segments[prev_index].before >= segment.before:
                prev_index = back_pointers[prev_index]
            if prev_index < 0 or segments[prev_index].after >= segment.after:
                break
            segment = Segment(
                segments[prev_index].first,
                segment.last,
                segments[prev_index].before,
                segment.after,
            )
            merge_index = prev_index
            prev_index = back_pointers[prev_index]
            del segments[merge_index:], back_pointers[merge_index:]
        segments.append(segment)
        back_pointers.append(prev_index)
    return segments


def _high_scoring_segments(scores: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
    """Return each text's maximal segments that meet the minimum score, one per array row."""
    positive_indices = np.flatnonzero(scores > 0)
    cumulative = np.cumsum(scores)[positive_indices]
    positive_segments = list(
        map(
            Segment,
            positive_indices.tolist(),
            positive_indices.tolist(),
            (cumulative - scores[positive_indices]).tolist(),
            cumulative.tolist(),
        )
    )
    high_scoring = [
        segment
        for start, end in pairwise(
            np.searchsorted(positive_indices, token_offsets).tolist()
        )
        for segment in maximal_segments(positive_segments[start:end])
        if segment.after - segment.before >= _MIN_SEGMENT_NATS * _UNITS_PER_NAT
    ]
    return np.array(high_scoring, np.int64).reshape(-1, len(Segment._fields))


def _fit_log_odds(
    train_df: DataFrame, settings: ToxicitySettings
) -> tuple[ToxicityModel, list[np.ndarray]]:
    """Return the uncalibrated model and, for each label, the log-odds with one text of that label held out."""
    letters = _letter_table()
    counts = count_keys(
        train_df, partial(_distinct_keys, letters=letters), F.col("label") == 1
    )
    counts = materialize_as_table(
        counts.selectExpr("key", "marked_uses AS toxic", "uses - marked_uses AS clean")
    )
    token_counts = counts.where("key % 2 = 0")
    total_toxic, total_clean = token_counts.selectExpr(
        "nvl(sum(toxic), 0) + 1", "nvl(sum(clean), 0) + 1"
    ).first()
    prior = settings.prior_texts / (total_toxic + total_clean)

    def estimate_log_odds(
        held_out_toxic: int, held_out_clean: int
    ) -> tuple[Column, Column]:
        toxic = (
            F.greatest(F.col("toxic") - held_out_toxic, F.lit(0)) + prior * total_toxic
        )
        clean = (
            F.greatest(F.col("clean") - held_out_clean, F.lit(0)) + prior * total_clean
        )
        log_odds = F.log(toxic / total_toxic) - F.log(clean / total_clean)
        return log_odds, F.abs(log_odds) / F.sqrt(1 / toxic + 1 / clean)

    estimates = {
        "whole": estimate_log_odds(0, 0),
        "less_clean": estimate_log_odds(0, 1),
        "less_toxic": estimate_log_odds(1, 0),
    }
    lexicon = (
        counts.withColumns(
            {
                name: F.when(z >= settings.min_z, log_odds)
                for name, (log_odds, z) in estimates.items()
            }
        )
        .where(F.coalesce(*estimates).isNotNull())
        .toArrow()
        .sort_by("key")
        .to_pandas()
    )
    significant_tokens = lexicon[lexicon["whole"].notna() & (lexicon["key"] % 2 == 0)]
    pooled_log_odds = math.log1p(
        -significant_tokens["toxic"].sum() / total_toxic
    ) - math.log1p(-significant_tokens["clean"].sum() / total_clean)
    default_log_odds = min(pooled_log_odds, -_MIN_DRIFT_NATS)
    full_log_odds, *held_out_log_odds = [
        np.append(lexicon[name].fillna(default_log_odds), default_log_odds)
        for name in estimates
    ]
    return (
        ToxicityModel(letters, pd.Index(lexicon["key"]), full_log_odds),
        held_out_log_odds,
    )


def _letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters, marks and digits and maps everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
            for c in characters
        ],
        "<u4",
    )


class _Tokens:
    """The alphanumeric tokens in a batch of texts. Token hashes are even and stem hashes are odd."""

    def __init__(self, texts: list[bytes], letters: np.ndarray):
        characters, self._text_starts = code_points(texts)
        lowercased = letters.take(characters)
        self._four_byte_text = lowercased.tobytes()
        self._starts, self._ends = find_true_runs(lowercased > 0)
        self.bounds = np.searchsorted(self._starts, self._text_starts)

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets within its own text."""
        text_offsets = np.repeat(self._text_starts[:-1] + 1, np.diff(self.bounds))
        return self._starts - text_offsets, self._ends - text_offsets

    def hashes(self) -> np.ndarray:
        return span_hashes(self._four_byte_text, 4 * self._starts, 4 * self._ends) & ~1

    def stems(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each stem length, yield the indices of the tokens that exceed it and the hashes of their stems."""
        for length in _STEM_LENGTHS:
            token_indices = np.flatnonzero(self._ends - self._starts > length)
            starts = 4 * self._starts[token_indices]
            yield token_indices, span_hashes(
                self._four_byte_text, starts, starts + 4 * length
            ) | 1


def _distinct_keys(texts: list[bytes], letters: np.ndarray) -> Keys:
    tokens = _Tokens(texts, letters)
    stem_keys = [
        Keys(stems, np.searchsorted(token_indices, tokens.bounds))
        for token_indices, stems in tokens.stems()
    ]
    keys_by_kind = [
        np.split(keys, offsets[1:-1])
        for keys, offsets in (Keys(tokens.hashes(), tokens.bounds), *stem_keys)
    ]
    distinct_keys = [
        pd.unique(np.concatenate(text_keys)) for text_keys in zip(*keys_by_kind)
    ]
    return Keys(
        np.concatenate(distinct_keys),
        sizes_to_offsets([len(keys) for keys in distinct_keys]),
    )
