"""Greedy forward selection of features by cross-validated accuracy.

Refitting every candidate in every fold would take thousands of passes over the rows. Instead, all
models are fitted from one summary, and each step takes one pass for any number of candidates.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from courtcast.ml.examples import Examples
from courtcast.ml.ridge import DEFAULT_ALPHA
from courtcast.ml.validation import Folds, HeldOutSet
from courtcast.operators.scaling import Bounds
from courtcast.session import cached

N_FEATURES = 30
# Number of passes over the data in approximate selection, regardless of its size.
ACCURACY_STEPS = 5
# Mean squared errors within this tolerance are tied, e.g. for a feature and its complement.
_ERROR_TOLERANCE = 1e-12


@dataclass
class Selection:
    """Selected features, as indices into the folds' bounds, and correct predictions per step."""

    folds: Folds
    picks: list[int] = field(default_factory=list)
    hits: list[int | None] = field(default_factory=list)

    def candidates(self) -> list[list[int]]:
        """Return every subset that extends the selection by one feature, in column order."""
        remaining = (
            index for index in range(len(self.folds.bounds)) if index not in self.picks
        )
        return [[*self.picks, index] for index in remaining]

    def in_pick_order(self) -> list[str]:
        """Return the selected feature names in selection order."""
        names = list(self.folds.bounds)
        return [names[index] for index in self.picks]

    def chosen(self) -> Bounds:
        """Return the bounds of the selected features in column order."""
        features = list(self.folds.bounds.items())
        return dict(features[index] for index in sorted(self.picks))


def select_forward(
    examples: Examples,
    selections: Sequence[Selection],
    n_features: int = N_FEATURES,
    alpha: float = DEFAULT_ALPHA,
) -> None:
    """Extend each selection in place to ``n_features``, or until no features remain.

    Each step adds the feature with the most correct predictions, even if accuracy does not
    improve, breaking ties by column order. Integer counts are compared, so the result does not
    depend on partitioning. All selections share the same passes over the data.
    """

    def get_unfinished() -> list[Selection]:
        eligible = (
            selection for selection in selections if selection.folds.tested_rows
        )
        return [
            s for s in eligible if len(s.picks) < min(n_features, len(s.folds.bounds))
        ]

    if not get_unfinished():
        return
    held_out = HeldOutSet(examples, [selection.folds for selection in get_unfinished()])
    with cached(held_out.chunks):
        while active := get_unfinished():
            trials = [
                selection.folds.trials(selection.candidates(), alpha)
                for selection in active
            ]
            counts = iter(
                held_out.count_hits(
                    [trial for fold_trials in trials for trial in fold_trials]
                )
            )
            for selection, fold_trials in zip(active, trials):
                n_correct = sum(next(counts) for _ in fold_trials)
                selection.picks = selection.candidates()[int(n_correct.argmax())]
                selection.hits.append(int(n_correct.max()))


def select_forward_approx(
    examples: Examples,
    folds: Folds,
    n_features: int = N_FEATURES,
    alpha: float = DEFAULT_ALPHA,
    counted_steps: int = ACCURACY_STEPS,
) -> Selection:
    """Run forward selection, ranking early steps by held-out squared error to avoid scans.

    Only the last ``counted_steps`` (at least one) evaluate accuracy, so the final count is exact.
    """
    selection = Selection(folds)
    if folds.tested_rows:
        for _ in range(min(n_features, len(folds.bounds)) - max(1, counted_steps)):
            candidates = selection.candidates()
            errors = folds.squared_errors(candidates, alpha) / folds.tested_rows
            selection.picks = candidates[
                int((errors <= errors.min() + _ERROR_TOLERANCE).argmax())
            ]
            selection.hits.append(None)
        select_forward(examples, [selection], n_features, alpha)
    return selection
