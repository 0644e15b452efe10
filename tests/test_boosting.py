"""Test boosting against a brute-force reference that evaluates every split on the raw rows."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.learning import blocks, boosting
from creditloom.learning.bins import find_bins
from creditloom.learning.examples import FitSpec
from creditloom.learning.families import DEPTHWISE, GRADIENT, LEAFWISE, BoostingSettings


def brute_force_margins(
    left_masks, label, sample_weights, settings: BoostingSettings
) -> list[np.ndarray]:
    """Return the log-odds after each tree. `left_masks` has one row mask per candidate split."""

    def find_best_split(leaf_mask, depth):
        def score_node(mask):
            g, h, n = (mask @ values for values in (gradient, hessian, sample_weights))
            denominator = (h if settings.second_order else n) + settings.leaf_penalty
            is_valid = (n >= settings.min_child_rows) & (
                h >= settings.min_child_hessian
            )
            return np.where(is_valid, g * g / np.maximum(denominator, 1e-12), -np.inf)

        gains = (
            score_node(left_masks & leaf_mask)
            + score_node(~left_masks & leaf_mask)
            - score_node(leaf_mask)
        )
        gain = gains.max() if depth < settings.max_depth else 0
        return (
            gain,
            leaf_mask,
            depth,
            left_masks[np.argmax(gains >= gains.max() * (1 - 1e-9))],
        )

    margins = [
        np.full(
            len(label),
            np.log((sample_weights @ label) / (sample_weights @ (1 - label))),
        )
    ]
    for _ in range(settings.n_trees):
        p = 1 / (1 + np.exp(-margins[-1]))
        gradient, hessian = sample_weights * (p - label), sample_weights * p * (1 - p)
        leaves = [find_best_split(np.ones(len(label), bool), 0)]
        while len(leaves) != settings.max_leaves and leaves[-1][0] > 1e-9:
            _, leaf_mask, depth, left_mask = leaves.pop()
            leaves += [
                find_best_split(leaf_mask & side_mask, depth + 1)
                for side_mask in (left_mask, ~left_mask)
            ]
            leaves.sort(key=lambda candidate: candidate[0])
        leaf_updates = [
            leaf_mask
            * -(gradient @ leaf_mask)
            / (hessian @ leaf_mask + settings.leaf_penalty)
            for _, leaf_mask, _, _ in leaves
        ]
        margins.append(margins[-1] + settings.rate * sum(leaf_updates))
    return margins


def test_all_boosting_families_match_brute_force(training_sets, monkeypatch):
    # Update and checkpoint frequently so that a few trees exercise both code paths.
    monkeypatch.setattr(boosting, "PASSES_PER_UPDATE", 5)
    monkeypatch.setattr(blocks, "UPDATES_PER_CHECKPOINT", 2)
    settings_grid = [
        replace(GRADIENT.untuned, n_trees=6),
        replace(GRADIENT.untuned, n_trees=2),
        replace(DEPTHWISE.untuned, n_trees=4),
        replace(LEAFWISE.untuned, n_trees=3),
        replace(LEAFWISE.untuned, n_trees=3, max_leaves=7, max_depth=4),
    ]
    specs = [
        FitSpec(settings, fold)
        for settings in settings_grid
        for fold in training_sets.held_out
    ]
    models = boosting.fit_boosting(training_sets, specs)

    preprocessor = training_sets.preprocessor
    scored_df = preprocessor.encode(preprocessor.transform(training_sets.rows))
    for i, spec in enumerate(specs):
        scored_df = models[spec].with_probability(scored_df, f"p{i}", F.lit(True))
    scored_pdf = scored_df.toPandas()
    bins = find_bins(training_sets)
    left_masks = (
        np.stack(scored_pdf["features"]).T[bins.slot] <= bins.threshold[:, None]
    )
    for i, spec in enumerate(specs):
        sample_weights = np.stack(scored_pdf["copies"])[
            :, training_sets.set_no(spec.held_out)
        ].astype(float)
        margin = brute_force_margins(
            left_masks, scored_pdf["label"].to_numpy(), sample_weights, spec.settings
        )[-1]
        expected = 1 / (1 + np.exp(-margin[sample_weights > 0]))
        assert scored_pdf[f"p{i}"][sample_weights > 0].to_numpy() == pytest.approx(
            expected, abs=1e-5
        )


def test_interrupted_fit_resumes_from_checkpoint(training_sets, tmp_path, monkeypatch):
    spec = FitSpec(replace(DEPTHWISE.untuned, n_trees=8, max_depth=2))
    uninterrupted = boosting.fit_boosting(training_sets, [spec])[spec]

    passes, original_total = [], blocks.Blocks.total

    def interrupt_on_tenth_pass(*args):
        passes.append(len(passes))
        if len(passes) == 10:
            raise InterruptedError
        return original_total(*args)

    monkeypatch.setattr(boosting, "PASSES_PER_SAVE", 4)
    monkeypatch.setattr(blocks.Blocks, "total", interrupt_on_tenth_pass)
    with pytest.raises(InterruptedError):
        boosting.fit_boosting(training_sets, [spec], str(tmp_path))
    resumed = boosting.fit_boosting(training_sets, [spec], str(tmp_path))[spec]
    assert len(passes) == 10 + 4 * 2
    assert np.array_equal(
        np.concatenate(resumed.trees), np.concatenate(uninterrupted.trees)
    )

    flipped_labels_df = training_sets.rows.withColumn("label", 1 - F.col("label"))
    boosting.fit_boosting(
        replace(training_sets, rows=flipped_labels_df), [spec], str(tmp_path)
    )
    assert len(passes) == 10 + 4 * 2 + 8 * 2


def test_training_recovers_from_evicted_blocks(training_sets, monkeypatch):
    spec = FitSpec(replace(GRADIENT.untuned, n_trees=4))
    expected = boosting.fit_boosting(training_sets, [spec])[spec]
    original_total = blocks.Blocks.total

    def unpersist_then_aggregate(*args):
        sc = training_sets.rows.sparkSession.sparkContext
        for rdd in sc._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_total(*args)

    monkeypatch.setattr(boosting, "PASSES_PER_UPDATE", 4)
    monkeypatch.setattr(blocks.Blocks, "total", unpersist_then_aggregate)
    actual = boosting.fit_boosting(training_sets, [spec])[spec]
    assert [tree.tolist() for tree in actual.trees] == [
        tree.tolist() for tree in expected.trees
    ]


def test_partial_sums_can_be_aggregated_on_executors(training_sets, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    with blocks.Blocks(training_sets, visits=10_000) as cached_blocks:
        (weight_sums,) = cached_blocks.total(lambda block: [block.copies.sum(axis=1)])
    assert weight_sums.tolist() == [
        sum(training_sets.training_sizes(fold)) for fold in (0, None)
    ]


def test_rows_are_routed_only_through_splits_needed_for_histograms(
    training_sets, monkeypatch
):
    routing_trees = []
    original_router = boosting._Booster.router
    monkeypatch.setattr(
        boosting._Booster,
        "router",
        lambda self: routing_trees.append(original_router(self)) or routing_trees[-1],
    )
    boosting.fit_boosting(
        training_sets, [FitSpec(replace(LEAFWISE.untuned, n_trees=1))]
    )
    assert len(routing_trees) > 4
    for tree in routing_trees:
        is_inactive_leaf = (tree["left"] == 0) & (tree["value"] < 0)
        left_children = tree["left"][tree["left"] > 0]
        assert not (
            is_inactive_leaf[left_children] & is_inactive_leaf[left_children + 1]
        ).any()
