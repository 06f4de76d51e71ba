"""Logistic regression for more classes than fit on one machine: the coefficients stay in a DataFrame throughout.

Classes and distinct feature vectors (*points*) are both partitioned into blocks. A scan iterates over all class blocks
for each point block to compute the softmax normalizers, then over all point blocks for each class block to compute the
gradient. Labels are used only through per-class feature sums. The optimizer is L-BFGS, preconditioned by per-class
Hessians, in the vector-free form of Chen, Wang and Zhou (2014): its vectors stay distributed in the blocks, and only
their dot products are collected to the driver.

A scan costs one exponential per point and class, which is inherent to the model. Memory is bounded by two blocks.
"""

import io
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import and_, itemgetter
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import finite
from tablelens.operators.geometry import as_vectors, row_outer_products, row_slices
from tablelens.operators.joins import with_join_hint
from tablelens.workspace import materialize, ship_package, get_task_count

log = logging.getLogger(__name__)

BLOCK_ROWS = 2048
HISTORY_SIZE = 10
# The fit has converged when a step's expected decrease is less than this fraction of the loss.
TOLERANCE = 1e-13
MAX_SCANS = 1000

# Sized so that a batch of margins fits in the CPU cache.
_MAX_MARGINS_PER_BATCH = 1 << 16

# A block is a set of named arrays with one row per class or point.
type Block = dict[str, np.ndarray]


@dataclass(frozen=True)
class ClassTable:
    """A multinomial model stored as rows ``(class, class_no, size, weights, intercept)``, numbered in class order."""

    table: DataFrame

    fitted: ClassVar[bool] = True

    @property
    def features(self) -> list[str]:
        return self.table.schema["weights"].dataType.names

    @property
    def fit_rows(self) -> int:
        return self.table.agg(F.sum("size")).first()[0]

    def predict(
        self,
        table: DataFrame,
        class_rows: int = BLOCK_ROWS,
        point_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Add the ``predicted`` class and its ``probability``. Both are null if any feature is null or non-finite."""
        values = [finite(name) + 0.0 for name in self.features]
        rows = table.withColumn(
            "_point", F.when(reduce(and_, map(F.isnotnull, values)), F.array(values))
        )
        points = _Blocks.of(
            rows.select(F.col("_point").alias("row")).dropna().distinct(), point_rows
        )
        terms = F.array("class_no", "weights.*", "intercept").alias("row")
        best_classes = points.meet(
            _Blocks.of(self.table.select(terms), class_rows), _predict_best_classes
        ).rows()
        predictions = best_classes.select(
            F.slice("row", 3, len(values)).alias("_point"),
            F.col("row")[0].cast("long").alias("class_no"),
            F.col("row")[1].alias("_probability"),
        )
        labelled = predictions.join(
            with_join_hint(
                self.table.select("class_no", F.col("class").alias("_class"))
            ),
            "class_no",
        )
        return (
            rows.join(
                with_join_hint(materialize(labelled.drop("class_no"))), "_point", "left"
            )
            .withColumns(
                {"predicted": F.col("_class"), "probability": F.col("_probability")}
            )
            .drop("_point", "_class", "_probability")
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients in the same format as ``LogisticModel.coefficients``."""
        terms = F.map_from_arrays(
            F.lit([*self.features, "intercept"]), F.array("weights.*", "intercept")
        )
        exploded = self.table.select(
            F.col("class").cast("string"), F.explode(terms).alias("term", "coefficient")
        )
        return exploded.withColumn("fit_rows", F.lit(self.fit_rows).cast("long"))


def fit_class_table(
    classes: DataFrame,
    examples: DataFrame,
    features: Sequence[str],
    class_rows: int = BLOCK_ROWS,
    point_rows: int = BLOCK_ROWS,
) -> ClassTable:
    """Minimize the ``fit_logistic`` objective, given ``classes (class, size, means)`` and every row's ``features``."""
    indexed_classes = materialize(
        classes.orderBy("class").withColumn("class_no", F.monotonically_increasing_id())
    )
    feature_means = (
        F.sum(F.col("means")[index] * F.col("size")) / F.sum("size")
        for index in range(len(features))
    )
    mean_log_size, *center = indexed_classes.agg(
        F.avg(F.log("size")), *feature_means
    ).first()
    center = np.array(center)
    weighted_points = examples.groupBy("features").agg(
        F.array_prepend("features", F.count("*").cast("double")).alias("row")
    )
    points = _Blocks.of(weighted_points, point_rows)
    class_stats = indexed_classes.select(
        F.concat(F.array("class_no", "size").cast("array<double>"), "means").alias(
            "row"
        )
    )

    def evaluate(class_blocks: _Blocks) -> _State:
        terms = class_blocks.map(lambda block: {"terms": block["terms"]})
        blocks = class_blocks.meet(
            points.meet(terms, partial(_compute_log_normalizers, center)),
            _compute_derivatives,
        ).stored()
        partial_sums = blocks.map(_summarize_block).rows().select(F.posexplode("row"))
        sums = (
            partial_sums.groupBy("pos")
            .agg(F.sum("col").alias("sum"))
            .toArrow()
            .sort_by("pos")["sum"]
            .to_numpy()
        )
        return _State.of(blocks, sums, len(features) + 1)

    state = evaluate(
        _Blocks.of(class_stats, class_rows).map(
            partial(_init_block, center, mean_log_size)
        )
    )
    step_size = 1.0
    for _ in range(MAX_SCANS):
        mixture, expected_decrease = state.direction()
        log.info(
            "the loss is %.10g, and the next step promises to take off %.3g",
            state.loss,
            step_size * expected_decrease,
        )
        if expected_decrease <= TOLERANCE * state.loss / step_size:
            break
        trial = evaluate(
            state.blocks.map(
                partial(
                    _apply_step,
                    step_size * mixture,
                    step_size * mixture @ state.vector_means,
                )
            )
        )
        state, step_size = (
            (trial, min(2 * step_size, 1.0))
            if trial.loss <= state.loss
            else (state, step_size / 4)
        )
    else:
        log.warning("the logistic fit has not converged in %d scans", MAX_SCANS)

    row = F.col("row")
    weights = F.struct(
        *(row[index].alias(name) for index, name in enumerate(features, 1))
    ).alias("weights")
    fitted = state.blocks.map(partial(_finalize_coefficients, center)).rows()
    fitted = fitted.select(
        row[0].cast("long").alias("class_no"),
        weights,
        F.element_at(row, -1).alias("intercept"),
    )
    return ClassTable(
        materialize(
            indexed_classes.drop("means").join(fitted.hint("merge"), "class_no")
        )
    )


class _Blocks(NamedTuple):
    """A table ``(block_no, arrays)`` with at most ``total`` rows, each a serialized ``Block``."""

    table: DataFrame
    total: int

    @classmethod
    def of(cls, rows: DataFrame, block_rows: int) -> "_Blocks":
        """Hash-partition distinct ``row`` arrays into materialized blocks, each holding one sorted matrix ``rows``."""
        ship_package(rows.sparkSession)
        rows = materialize(rows.select("row"))
        num_blocks = rows.count() // block_rows + 1

        def build_block(key: tuple, group: pa.Table) -> pa.Table:
            matrix = (
                group["row"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(group), -1)
            )
            return pa.table(
                _serialize_block(
                    key[0].as_py(), {"rows": matrix[np.lexsort(matrix.T[::-1])]}
                )
            )

        grouped = rows.withColumn(
            "block_no", F.pmod(F.xxhash64("row"), F.lit(num_blocks))
        ).groupBy("block_no")
        return cls(
            grouped.applyInArrow(build_block, "block_no long, arrays binary"),
            num_blocks,
        ).stored()

    def stored(self) -> "_Blocks":
        return self._replace(table=materialize(self.table))

    def map(self, func: Callable[[Block], Block]) -> "_Blocks":
        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_block(block_no, func(block))
                for block_no, block in _deserialize_blocks(batches)
            )

        return self._replace(
            table=self.table.mapInArrow(map_batches, self.table.schema)
        )

    def meet(
        self, others: "_Blocks", func: Callable[[Block, Iterator[Block]], Block]
    ) -> "_Blocks":
        """Replace each block with the result of calling ``func`` on it and an ordered iterator over all ``others``."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_no, group in groupby(_deserialize_blocks(batches), itemgetter(0)):
                blocks = map(itemgetter(1), group)
                yield _serialize_block(block_no, func(next(blocks), blocks))

        target_block_nos = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(self.total - 1))
        ).alias("block_no")
        cogrouped = (
            self.table.withColumn("turn", F.lit(-1))
            .union(
                others.table.select(
                    target_block_nos, "arrays", F.col("block_no").alias("turn")
                )
            )
            .repartition(
                get_task_count(self.table.sparkSession, self.total - 1, 1), "block_no"
            )
            .sortWithinPartitions("block_no", "turn")
        )
        return self._replace(
            table=cogrouped.mapInArrow(process_partition, self.table.schema)
        )

    def rows(self) -> DataFrame:
        """Flatten the blocks' ``rows`` matrices into a DataFrame with one ``row`` array per matrix row."""

        def flatten_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"row": as_vectors(block["rows"])})
                for _, block in _deserialize_blocks(batches)
            )

        return self.table.mapInArrow(flatten_blocks, "row array<double>")


class _State(NamedTuple):
    """The class blocks after a scan, with aggregates of the ``_lbfgs_basis_vectors`` that span the next step."""

    blocks: _Blocks
    loss: float
    vector_means: np.ndarray
    # Dot products with each basis vector: one row per stored gradient difference, then one for the current gradient.
    products: np.ndarray

    @classmethod
    def of(cls, blocks: _Blocks, sums: np.ndarray, num_terms: int) -> "_State":
        num_vectors = 2 * HISTORY_SIZE + 1
        (loss, num_classes), vector_sums, products = np.split(
            sums, [2, 2 + num_vectors * num_terms]
        )
        return cls(
            blocks,
            loss,
            vector_sums.reshape(num_vectors, num_terms) / num_classes,
            products.reshape(-1, num_vectors),
        )

    def direction(self) -> tuple[np.ndarray, float]:
        """Return the next step's basis coefficients, from the two-loop recursion, and its expected loss decrease."""
        valid_steps = np.flatnonzero(self.products.diagonal()[:HISTORY_SIZE] > 0)
        mixture = np.zeros(2 * HISTORY_SIZE + 1)
        step_coeffs = mixture[:HISTORY_SIZE]
        gradient_coeffs = mixture[HISTORY_SIZE:]
        gradient_coeffs[-1] = 1
        for step in valid_steps[::-1]:
            gradient_coeffs[step] = (
                -(gradient_coeffs @ self.products[:, step]) / self.products[step, step]
            )
        for step in valid_steps:
            step_coeffs[step] = (
                -gradient_coeffs[step]
                - self.products[step] @ mixture / self.products[step, step]
            )
        return -mixture, self.products[-1] @ mixture


def _init_block(center: np.ndarray, usual_log_size: float, block: Block) -> Block:
    """Initialize from the class frequencies. ``sums`` holds per-class input sums; each input ends with a constant 1."""
    class_nos, sizes, means = np.split(block["rows"], [1, 2], axis=1)
    terms = np.column_stack([np.zeros_like(means), np.log(sizes) - usual_log_size])
    history = np.zeros((len(terms), HISTORY_SIZE, terms.shape[1]))
    sums = np.column_stack([sizes * (means - center), sizes])
    return {
        "numbers": class_nos,
        "sums": sums,
        "terms": terms,
        "steps": history,
        "changes": history,
    }


def _apply_step(mixture: np.ndarray, mean: np.ndarray, block: Block) -> Block:
    """Update the coefficients. Subtracting the mean over all classes preserves probabilities and lowers the penalty."""
    step = mixture @ _lbfgs_basis_vectors(block) - mean
    return block | {
        "terms": block["terms"] + step,
        "steps": _push_history(block["steps"], step),
    }


def _compute_log_normalizers(
    center: np.ndarray, points: Block, classes: Iterator[Block]
) -> Block:
    counts, features = np.split(points["rows"], [1], axis=1)
    inputs = np.column_stack([features - center, np.ones(len(counts))])
    log_normalizers = np.full(len(counts), -np.inf)
    for block in classes:
        for batch in row_slices(
            len(inputs), len(block["terms"]), _MAX_MARGINS_PER_BATCH
        ):
            log_normalizers[batch] = np.logaddexp(
                log_normalizers[batch], _log_sum_exp(inputs[batch] @ block["terms"].T)
            )
    return {"counts": counts, "inputs": inputs, "log_totals": log_normalizers[:, None]}


def _compute_derivatives(block: Block, points: Iterator[Block]) -> Block:
    """Add per-class gradients and Hessians. The log-normalizer part of the loss is apportioned by class size."""
    terms, sums = block["terms"], block["sums"]
    hessians = np.zeros((len(terms), terms.shape[1] ** 2))
    log_normalizer_sum = 0.0
    num_rows = 0.0
    for point_block in points:
        counts = point_block["counts"]
        inputs = point_block["inputs"]
        log_normalizers = point_block["log_totals"]
        log_normalizer_sum = log_normalizer_sum + (counts * log_normalizers).sum()
        num_rows = num_rows + counts.sum()
        for batch in row_slices(len(inputs), len(terms), _MAX_MARGINS_PER_BATCH):
            margins = inputs[batch] @ terms.T
            margins -= log_normalizers[batch]
            hessians += np.exp(margins, out=margins).T @ (
                counts[batch] * row_outer_products(inputs[batch])
            )
    hessians = hessians.reshape(*terms.shape, -1)
    penalty_mask = np.append(np.ones(terms.shape[1] - 1), 0)
    gradient = hessians[:, -1] - sums + penalty_mask * terms
    return block | {
        "loss": log_normalizer_sum * sums[:, -1].sum() / num_rows
        + (terms * (penalty_mask * terms / 2 - sums)).sum(),
        "hessians": hessians + np.diag(penalty_mask),
        "changes": _push_history(
            block["changes"], gradient - block.get("gradient", gradient)
        ),
        "gradient": gradient,
    }


def _lbfgs_basis_vectors(block: Block) -> np.ndarray:
    """Return each class's stored steps, followed by its gradient differences and gradient, both preconditioned."""
    hessians = block["hessians"] * (1 + 1e-12 * np.eye(block["terms"].shape[1]))
    hessians[:, -1, -1] += 1e-9
    preconditioned = np.linalg.solve(hessians, _stack_gradients(block).mT).mT
    return np.concatenate([block["steps"], preconditioned], axis=1)


def _stack_gradients(block: Block) -> np.ndarray:
    return np.concatenate([block["changes"], block["gradient"][:, None]], axis=1)


def _summarize_block(block: Block) -> Block:
    vectors = _lbfgs_basis_vectors(block)
    products = np.einsum("cgw,cvw->gv", _stack_gradients(block), vectors)
    return {
        "rows": np.hstack(
            [block["loss"], len(vectors), vectors.sum(axis=0).ravel(), products.ravel()]
        )[None]
    }


def _finalize_coefficients(center: np.ndarray, block: Block) -> Block:
    weights = block["terms"][:, :-1]
    intercepts = block["terms"][:, -1]
    return {
        "rows": np.column_stack(
            [block["numbers"], weights, intercepts - weights @ center]
        )
    }


def _predict_best_classes(points: Block, classes: Iterator[Block]) -> Block:
    """Return rows of the most probable class number (the lowest on ties), its probability, and the point."""
    inputs = np.column_stack([points["rows"], np.ones(len(points["rows"]))])
    best_class_nos, max_margins, log_normalizers = np.full((3, len(inputs)), -np.inf)
    for block in classes:
        for batch in row_slices(
            len(inputs), len(block["rows"]), _MAX_MARGINS_PER_BATCH
        ):
            margins = inputs[batch] @ block["rows"][:, 1:].T
            class_no = block["rows"][margins.argmax(axis=1), 0]
            margin = margins.max(axis=1)
            is_better = (margin > max_margins[batch]) | (
                (margin == max_margins[batch]) & (class_no < best_class_nos[batch])
            )
            best_class_nos[batch], max_margins[batch] = np.where(
                is_better, class_no, best_class_nos[batch]
            ), np.maximum(margin, max_margins[batch])
            log_normalizers[batch] = np.logaddexp(
                log_normalizers[batch], _log_sum_exp(margins)
            )
    return {
        "rows": np.column_stack(
            [best_class_nos, np.exp(max_margins - log_normalizers), points["rows"]]
        )
    }


def _log_sum_exp(margins: np.ndarray) -> np.ndarray:
    """Compute the log-sum-exp of each row. Overwrites ``margins`` in place."""
    max_margins = margins.max(axis=1)
    margins -= max_margins[:, None]
    return max_margins + np.log(np.exp(margins, out=margins).sum(axis=1))


def _push_history(history: np.ndarray, latest: np.ndarray) -> np.ndarray:
    return np.concatenate([history[:, 1:], latest[:, None]], axis=1)


def _serialize_block(block_no: int, block: Block) -> pa.RecordBatch:
    np.savez(buffer := io.BytesIO(), **block)
    return pa.record_batch({"block_no": [block_no], "arrays": [buffer.getvalue()]})


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        for block_no, arrays in zip(batch["block_no"].to_pylist(), batch["arrays"]):
            yield block_no, dict(np.load(io.BytesIO(arrays.as_py())))
