"""Detect licence notices with a trained paragraph classifier and verify them against templates.

The classifier is a multinomial logistic regression on the word n-grams of known notices. Besides the
licence families it has a class for ordinary text, and ``unknown`` for notices of any other licence.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm import license_notices
from lacuna.llm.batches import map_text_batches
from lacuna.llm.documents import document_id, whole_text
from lacuna.llm.ftrl import Ftrl, SparseRows, probabilities
from lacuna.llm.words import TokenizedTexts, hash_ngrams, tokenize
from lacuna.storage.sizes import repartition_for_parallelism

UNKNOWN = "unknown"

_ORDINARY, _UNKNOWN, _FIRST_FAMILY = range(3)
_NGRAM_LENGTHS = (1, 2, 3)
_FILTER_BITS = 18
_OPTIMIZER = Ftrl(rate=0.5, smoothing=1.0, l1=0.05, l2=0.01)
_EPOCHS = 3
_VARIANTS_PER_CLASS = 250
_MAX_BACKGROUND_LENGTH = 2000
# Fraction of held-out notices for other licences that may be misclassified as a known family.
_FALSE_FAMILY_RATE = 0.01
# Matches a line plus any following lines that appear to continue its sentence.
_PARAGRAPH = re.compile(r"\S[^\n]*(?:(?<![.!?])(?<![.!?]\r)\n[ \t#*/]*[a-z][^\n]*)*")
_NOTICES_TYPE = "array<struct<start: bigint, end: bigint, family: string, probability: double, template_similarity: double>>"


@dataclass(frozen=True)
class NgramVocabulary:
    """Sorted hashes of the feature n-grams, with a bitmap prefilter that rejects most out-of-vocabulary n-grams."""

    hashes: np.ndarray
    possible: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> NgramVocabulary:
        words = tokenize(texts)
        hashes = np.unique(
            np.concatenate(
                [
                    hash_ngrams(words.hashes, words.owners, length)[1]
                    for length in _NGRAM_LENGTHS
                ]
            )
        )
        return cls(hashes, np.isin(np.arange(1 << _FILTER_BITS), _leading_bits(hashes)))

    def features(self, words: TokenizedTexts) -> SparseRows:
        """Return binary n-gram features and an intercept for each text. Surrounding words do not dilute a notice."""
        num_texts = len(words.word_offsets) - 1
        row_indices = [np.arange(num_texts)]
        features = [np.full(num_texts, len(self.hashes))]
        for length in _NGRAM_LENGTHS:
            starts, hashes = hash_ngrams(words.hashes, words.owners, length)
            candidates = np.flatnonzero(self.possible[_leading_bits(hashes)])
            feature_indices = np.searchsorted(self.hashes, hashes[candidates])
            in_vocabulary = (
                self.hashes.take(feature_indices, mode="clip") == hashes[candidates]
            )
            row_indices.append(words.owners[starts[candidates[in_vocabulary]]])
            features.append(feature_indices[in_vocabulary])
        counts = SparseRows.counting(
            np.concatenate(row_indices), np.concatenate(features), num_texts
        )
        return replace(counts, values=np.ones(len(counts.values), np.float32))


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated licence classifier. A family prediction requires a probability of at least ``threshold``.

    ``templates`` holds the word bigrams of each family's templates.
    """

    families: list[str]
    vocabulary: NgramVocabulary
    weights: np.ndarray
    threshold: float
    templates: list[list[frozenset]]

    @cached_property
    def template_pairs(self) -> frozenset:
        return frozenset().union(
            *(template for family in self.templates for template in family)
        )

    def classify(
        self, paragraphs: Sequence[str], min_similarity: float
    ) -> Iterator[tuple[int, str, float, float]]:
        """Yield the index, family, probability and template similarity of each paragraph classified as a notice."""
        return self.classify_words(tokenize(paragraphs), min_similarity)

    def classify_words(
        self, words: TokenizedTexts, min_similarity: float
    ) -> Iterator[tuple[int, str, float, float]]:
        class_probs = probabilities(self.vocabulary.features(words).dot(self.weights))
        for idx in np.flatnonzero(class_probs[:, _ORDINARY] < 0.5).tolist():
            family_idx = int(class_probs[idx, _FIRST_FAMILY:].argmax())
            probability, bigrams = float(
                class_probs[idx, _FIRST_FAMILY + family_idx]
            ), _word_pairs(words, idx)
            similarity = max(
                len(bigrams & template) / len(template)
                for template in self.templates[family_idx]
            )
            if probability >= self.threshold and similarity >= min_similarity:
                yield idx, self.families[family_idx], probability, similarity
            else:
                yield idx, UNKNOWN, float(1 - class_probs[idx, _ORDINARY]), similarity


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    max_background: int = 1000,
) -> LicenseModel:
    """Train a classifier on licence ``templates`` (the standard ones by default) and background text from ``docs``.

    Notices are augmented by dropping words and adding surrounding text. The background is one paragraph from
    each of up to ``max_background`` hash-sampled documents, excluding paragraphs that match a template. The
    temperature and threshold are calibrated on new variants and on other licences held out from training.
    """
    templates = templates or license_notices.standard_templates()
    template_bigrams = [_template_pairs(texts) for texts in templates.values()]
    background = _exclude_notices(
        _sample_paragraphs(docs, max_background),
        [bigrams for family in template_bigrams for bigrams in family],
    )
    other_notices = [
        license_notices.notices(license_notices.OTHER_LICENSE_NAMES[split::2])
        for split in (0, 1)
    ]
    known_notices = [text for texts in templates.values() for text in texts]
    vocabulary = NgramVocabulary.of(
        [*known_notices, *other_notices[0], *license_notices.HARD_NEGATIVES]
    )

    def build_dataset(split: int) -> tuple[SparseRows, np.ndarray]:
        placeholder_notices = license_notices.notices(
            [f"name{split}", f"name{split} License"]
        )
        class_texts = [
            license_notices.HARD_NEGATIVES,
            other_notices[split] + placeholder_notices,
            *templates.values(),
        ]
        texts, labels = zip(
            *_generate_examples(class_texts, background[split::2], random.Random(split))
        )
        return vocabulary.features(tokenize(texts)), np.array(labels)

    class_count = _FIRST_FAMILY + len(templates)
    train_rows, labels = build_dataset(0)
    state = Ftrl.initial_state(len(vocabulary.hashes) + 1, class_count)
    weights = _OPTIMIZER.weights(
        _OPTIMIZER.learn(
            state,
            train_rows.examples(),
            np.eye(class_count, dtype=np.float32)[labels],
            _EPOCHS,
        )
    )
    held_out_rows, labels = build_dataset(1)
    temperature, threshold = _calibrate(held_out_rows.dot(weights), labels)
    return LicenseModel(
        list(templates), vocabulary, weights / temperature, threshold, template_bigrams
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.8
) -> DataFrame:
    """Classify every paragraph and return each row's ``doc_id``, ``license`` and ``notices``, without a shuffle.

    Each notice has a ``start`` and exclusive ``end`` in code points, a ``family``, a ``probability`` and a
    ``template_similarity``: the fraction of the closest template's bigrams that it contains. The family is
    ``unknown`` if its probability is below the model's threshold or its similarity is below ``min_similarity``.
    ``license`` is the family of the most probable notice. Named licences take precedence over ``proprietary``,
    whose wording often accompanies them, and ``proprietary`` over ``unknown``; ties go to the later notice.
    A notice may span several lines, but cannot cross a blank line.

    ``license`` is null for texts without notices, including null and empty texts. Every row produces a result,
    even if its id is null or duplicated. Empty input produces empty output. Other columns are ignored.
    """

    def scan_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"].to_pylist()
        paragraphs = [
            (row, match)
            for row, text in enumerate(texts)
            for match in _PARAGRAPH.finditer(text)
        ]
        notices: list[list[tuple]] = [[] for _ in texts]
        adjacent = [
            row == next_row
            and texts[row].count("\n", match.end(), next_match.start()) == 1
            for (row, match), (next_row, next_match) in pairwise(paragraphs)
        ]
        for first, last, *prediction in _detect_notices(
            [match[0] for _, match in paragraphs], adjacent, model, min_similarity
        ):
            row, match = paragraphs[first]
            notices[row].append((match.start(), paragraphs[last][1].end(), *prediction))
        return [batch["doc_id"], notices]

    scanned = map_text_batches(
        repartition_for_parallelism(docs.select(document_id(), whole_text())),
        scan_batch,
        f"doc_id long, notices {_NOTICES_TYPE}",
    )
    rank_expr = f"struct(n.family != '{UNKNOWN}', n.family != 'proprietary', n.probability, n.start, n.family AS family)"
    return scanned.selectExpr(
        "doc_id",
        f"array_max(transform(notices, n -> {rank_expr})).family AS license",
        "notices",
    )


def _detect_notices(
    paragraphs: list[str],
    adjacent: list[bool],
    model: LicenseModel,
    min_similarity: float,
) -> list[tuple]:
    """Return the first and last paragraph index, family, probability and template similarity of each notice.

    Two ``adjacent`` paragraphs are merge candidates if a template bigram spans the line break or both are classified
    as notices. They are merged if the combined text matches a family better than the individual paragraphs do.
    """
    words = tokenize(paragraphs)
    notice_by_paragraph = {
        idx: (idx, idx, *prediction)
        for idx, *prediction in model.classify_words(words, min_similarity)
    }
    offsets = words.word_offsets.tolist()
    max_template_size = max(
        len(template) for family in model.templates for template in family
    )

    def can_merge_with_next(idx: int) -> bool:
        start, boundary, stop = offsets[idx : idx + 3]
        boundary_bigram = tuple(words.hashes[boundary - 1 : boundary + 1].tolist())
        return start < boundary < stop and (
            boundary_bigram in model.template_pairs
            or (idx in notice_by_paragraph and idx + 1 in notice_by_paragraph)
        )

    merge_points = {
        idx
        for idx, is_adjacent in enumerate(adjacent)
        if is_adjacent and can_merge_with_next(idx)
    }
    spans = []
    for first in merge_points:
        last = first
        while (
            last in merge_points
            and offsets[last + 1] - offsets[first + 1] <= 2 * max_template_size
        ):
            last += 1
            spans.append((first, last))
    spans.sort(key=lambda span: (span[1] - span[0], span))
    for first, last in spans:
        indices = range(first, last + 1)
        overlapping = {
            notice_by_paragraph[idx] for idx in indices if idx in notice_by_paragraph
        }
        if all(first <= notice[0] and notice[1] <= last for notice in overlapping):
            for _, family, probability, similarity in model.classify(
                ["\n".join(paragraphs[first : last + 1])], min_similarity
            ):
                if family != UNKNOWN and all(
                    similarity > notice[4]
                    for notice in overlapping
                    if notice[2] == family
                ):
                    notice_by_paragraph |= dict.fromkeys(
                        indices, (first, last, family, probability, similarity)
                    )
    return sorted(set(notice_by_paragraph.values()))


def _sample_paragraphs(docs: DataFrame, sample_size: int) -> list[str]:
    """Sample up to ``sample_size`` paragraphs by hash, at most one per document.

    Only about twice the required number of documents is selected, so task output does not grow with the corpus.
    """
    modulus = max(docs.count() // (2 * sample_size + 1), 1)
    texts = docs.select(
        whole_text(), F.xxhash64(document_id(), whole_text()).alias("lot")
    )
    lines = texts.filter(f"lot % {modulus} = 0").selectExpr(
        "lot", r"split(text, '\n') AS lines"
    )
    sampled_lines = lines.selectExpr(
        "lot", "lines[pmod(hash(lot), size(lines))] AS line"
    )
    valid_lines = sampled_lines.filter(
        F.length("line").between(1, _MAX_BACKGROUND_LENGTH)
    ).distinct()
    return [
        row.line
        for row in valid_lines.orderBy("lot", "line").limit(sample_size).collect()
    ]


def _exclude_notices(paragraphs: list[str], templates: list[frozenset]) -> list[str]:
    """Drop paragraphs with at least half of any template's bigrams, since the unlabelled sample may contain notices."""
    words = tokenize(paragraphs)
    template_bigrams = frozenset().union(*templates)

    def is_notice(idx: int) -> bool:
        bigrams = _word_pairs(words, idx) & template_bigrams
        return bool(bigrams) and any(
            2 * len(bigrams & template) >= len(template) for template in templates
        )

    return [paragraph for idx, paragraph in enumerate(paragraphs) if not is_notice(idx)]


def _generate_examples(
    class_texts: list[Sequence[str]], background: list[str], rng: random.Random
) -> Iterator[tuple[str, int]]:
    """Yield augmented ``(text, label)`` examples.

    Isolated words from notices are labelled as ordinary text, so the model learns phrases rather than keywords.
    """

    def add_context(words: list[str]) -> str:
        context = [
            rng.choice(background) if background and rng.random() < 0.3 else ""
            for _ in range(2)
        ]
        return " ".join([context[0], *words, context[1]])

    yield from ((paragraph, _ORDINARY) for paragraph in ["", *background])
    for label, texts in enumerate(class_texts):
        for variant_idx in range(max(_VARIANTS_PER_CLASS, len(texts))):
            words = texts[variant_idx % len(texts)].split()
            yield add_context(
                [word for word in words if len(words) < 16 or rng.random() > 0.05]
            ), label
            if variant_idx % 4 == 0:
                yield add_context(
                    [f"{word} etc" for word in rng.choices(words, k=rng.randint(0, 2))]
                ), _ORDINARY


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the temperature that minimises log loss and a threshold that limits false positives on other licences."""

    def log_loss(temperature: float) -> float:
        return -np.log(
            probabilities(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
        ).mean()

    temperature = min(np.geomspace(0.5, 4, 25).tolist(), key=log_loss)
    false_family_probs = probabilities(logits[labels == _UNKNOWN] / temperature)[
        :, _FIRST_FAMILY:
    ].max(axis=1)
    return temperature, max(
        float(np.quantile(false_family_probs, 1 - _FALSE_FAMILY_RATE)), 0.5
    )


def _template_pairs(templates: Sequence[str]) -> list[frozenset]:
    words = tokenize(templates)
    bigram_sets = [_word_pairs(words, idx) for idx in range(len(templates))]
    if not bigram_sets or not all(bigram_sets):
        raise ValueError("every family needs a template, and every template two words")
    return bigram_sets


def _word_pairs(words: TokenizedTexts, text_idx: int) -> frozenset:
    hashes = words.hashes_of(text_idx).tolist()
    return frozenset(zip(hashes, hashes[1:]))


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FILTER_BITS)).view(np.int64)
