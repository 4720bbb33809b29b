"""Detect and redact personally identifiable information (PII).

Well-formed email and IPv4 addresses, card numbers and international phone numbers are always detected. For the rest,
loose patterns generate overlapping candidates, boosted trees score them by format and context, and the calibrated
scores are filtered with a per-kind threshold.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, xxhash64

from tillbook.llm.boosting import BoostedTrees, fit_trees
from tillbook.llm.calibration import Calibration, fit_calibration
from tillbook.llm.frames import flat_map_texts, map_texts, text_or_empty
from tillbook.llm.pii_candidates import (
    KINDS,
    TRIGGER_PATTERN,
    Span,
    find_candidates,
    find_certain_spans,
    features,
)

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "score": pa.float64(),
    "certain": pa.bool_(),
}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_LABELLED_CANDIDATE_TYPE = pa.struct(
    {
        "hash": pa.int64(),
        "kind": pa.int32(),
        "features": pa.binary(),
        "right": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    calibration: Calibration
    thresholds: tuple[float, ...]

    def find(self, texts: pa.Array) -> dict[int, list[tuple]]:
        """Return spans by row index for texts matching `TRIGGER_PATTERN`, as tuples in `_SPANS_TYPE` field order."""
        matched_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, TRIGGER_PATTERN)
        )
        text_by_row = dict(
            zip(matched_rows.to_pylist(), texts.take(matched_rows).to_pylist())
        )
        candidates = [
            (row, span)
            for row, text in text_by_row.items()
            for span in find_candidates(text)
        ]
        accepted = defaultdict(dict)
        if candidates:
            flat_features = np.frombuffer(
                b"".join(
                    bytes(features(text_by_row[row], span)) for row, span in candidates
                ),
                np.uint8,
            )
            scores = self.calibration(
                self.trees.log_odds(flat_features.reshape(len(candidates), -1))
            )
            for (row, span), score in zip(candidates, scores.tolist()):
                if score >= self.thresholds[span.kind]:
                    accepted[row][span] = score
        return {
            row: _resolve_spans(text, accepted[row])
            for row, text in text_by_row.items()
        }


def fit_pii(
    annotated_df: DataFrame,
    max_candidates: int = 100_000,
    false_negative_cost: float = 2.0,
) -> PiiModel:
    """Train on rows of `text` and `spans` (`kind`, `start`, `end`). Only exact span matches are labelled positive.

    At most `max_candidates` are sampled, by text hash. A third of the texts is held out to calibrate the scores and
    pick the minimum-cost threshold per kind, where a false positive costs 1 and a false negative costs
    `false_negative_cost`. Null texts and spans are treated as empty. Raises `ValueError` if there are no candidates.
    """

    def label_candidates(batch: pa.RecordBatch) -> Iterable:
        rows = []
        for text, spans, text_hash in zip(*batch.to_pydict().values()):
            gold_spans = {
                (gold["kind"], gold["start"], gold["end"]) for gold in spans or ()
            }
            for span in find_candidates(text):
                is_positive = (KINDS[span.kind], span.start, span.end) in gold_spans
                rows.append(
                    (text_hash, span.kind, bytes(features(text, span)), is_positive)
                )
        return pa.array(rows, _LABELLED_CANDIDATE_TYPE).flatten()

    texts_df = annotated_df.select(
        text_or_empty("text").alias("text"), "spans", xxhash64("text").alias("hash")
    )
    labelled_df = flat_map_texts(
        texts_df,
        label_candidates,
        "hash long, kind int, features binary, right boolean",
    )
    sample = labelled_df.orderBy(*labelled_df.columns).limit(max_candidates).toArrow()
    if not len(sample):
        raise ValueError("the annotated texts hold no candidate")

    feature_matrix = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.uint8
    ).reshape(len(sample), -1)
    kinds = sample["kind"].to_numpy()
    labels = sample["right"].to_numpy()
    held_out = sample["hash"].to_numpy() % 3 == 0
    trees = fit_trees(feature_matrix[~held_out], labels[~held_out])
    log_odds = trees.log_odds(feature_matrix)
    calibration = fit_calibration(log_odds[held_out], labels[held_out])
    kind_masks = [held_out & (kinds == kind) for kind in range(len(KINDS))]
    thresholds = tuple(
        _find_min_cost_threshold(
            calibration(log_odds[mask]), labels[mask], false_negative_cost
        )
        for mask in kind_masks
    )
    return PiiModel(trees, calibration, thresholds)


def find_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Add a `spans` column of PII spans: `kind`, `start`, `end`, `score` and `certain` (detected by format alone).

    Offsets are code points into the full text, end exclusive. Spans are sorted by start, then in `KINDS` order. All
    `certain` spans are kept, even where kinds overlap. Overlaps between other candidates are resolved by longest
    span, then highest score, then earliest start. Null or empty texts have no spans. Duplicate rows are preserved,
    and an existing `spans` column is overwritten. Runs as a single scan with no shuffle.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = model.find(texts)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    return docs.withColumn(
        "spans", map_texts(text_or_empty(text_col), detect_spans, _SPANS_TYPE)
    )


def redact_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Replace the spans detected by `find_pii` with tags such as `<EMAIL>`.

    Overlapping spans are merged under the first span's tag. Other columns, null texts and texts without PII are
    left unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = model.find(texts)
        redacted = {
            row: "".join(_iter_redacted_parts(texts[row].as_py(), spans))
            for row, spans in spans_by_row.items()
            if spans
        }
        return pa.array(map(redacted.get, range(len(texts))), pa.string())

    return docs.withColumn(
        text_col,
        coalesce(
            map_texts(text_or_empty(text_col), redact_batch, pa.string()), col(text_col)
        ),
    )


def _find_min_cost_threshold(
    scores: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the minimum-cost threshold, breaking ties by distance to the optimum for perfectly calibrated scores."""

    def compute_cost(threshold: float) -> tuple[float, float]:
        false_negatives = np.sum(labels & (scores < threshold))
        false_positives = np.sum(~labels & (scores >= threshold))
        return false_negative_cost * false_negatives + false_positives, abs(
            threshold - 1 / (1 + false_negative_cost)
        )

    return min((step / 20 for step in range(1, 20)), key=compute_cost)


def _resolve_spans(text: str, span_scores: dict[Span, float]) -> list[tuple]:
    selected = dict.fromkeys(find_certain_spans(text), (1.0, True))
    uncertain_mask = bytearray(b"\1" * len(text))
    occupied_mask = bytearray(len(text))
    for start, _, end in selected:
        uncertain_mask[start:end] = bytes(end - start)
    for span in sorted(
        span_scores, key=lambda span: (span.start - span.end, -span_scores[span], span)
    ):
        if (
            1 in uncertain_mask[span.start : span.end]
            and 1 not in occupied_mask[span.start : span.end]
        ):
            occupied_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            selected[span] = span_scores[span], False
    return [
        (KINDS[span.kind], span.start, span.end, *selected[span])
        for span in sorted(selected)
    ]


def _iter_redacted_parts(text: str, spans: list[tuple]) -> Iterator[str]:
    position = 0
    for kind, start, end, *_ in spans:
        if start >= position:
            yield f"{text[position:start]}<{kind.upper()}>"
        position = max(position, end)
    yield text[position:]
