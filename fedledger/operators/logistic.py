"""Per-group L2-regularised logistic regression as a Spark job.

Every group (an agency) minimises

    sum_i log(1 + exp(-s_i (w . x_i + b))) + |w|^2 / (2 C),   s_i = +-1,

with an unpenalised intercept and unscaled features.  This is the objective
of a plain ``LogisticRegression(C=1)``; Spark ML's own estimator averages the
loss and penalises standardised weights, which is a different model, so the
fit is written as Newton's method over grouped aggregates.

Each iteration is one aggregation over the rows: per group it sums the loss,
the gradient and the Hessian (1 + 7 + 28 numbers for six features).  Features
are centred and scaled per group inside the expression, which keeps the 7x7
systems well conditioned; the optimum is mapped back exactly.  Only those
sums reach the driver, one small row per group, and all groups advance in the
same pass, so the number of passes does not grow with the number of groups.
Steps are damped by backtracking until the loss decreases.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_MAX_ITER = 100


@dataclass
class GroupFit:
    """Solver state of one group."""

    n: int
    positives: int
    mu: np.ndarray
    sd: np.ndarray
    coef: np.ndarray  # standardised: [intercept, c_1..c_p]
    loss: float = float("inf")
    grad: np.ndarray | None = None
    hess: np.ndarray | None = None
    direction: np.ndarray | None = None
    step: float = 1.0
    trial: np.ndarray | None = None
    iterations: int = 0
    converged: bool = False
    history: list = field(default_factory=list)

    def weights(self) -> np.ndarray:
        return self.coef[1:] / self.sd

    def intercept(self) -> float:
        return float(self.coef[0] - np.dot(self.coef[1:] / self.sd, self.mu))


def group_stats(df: DataFrame, group: str, features, label: str) -> DataFrame:
    """Rows, positives, feature means and spreads, and the (population)
    covariances among features and with the label, per group.

    The covariances give the exact gradient and Hessian at the starting
    point, so the first Newton step costs no extra pass.  ``covar_pop``
    merges partial results stably, so large feature values do not cancel.
    """
    y = F.col(label).cast("double")
    xs = [F.col(f).cast("double") for f in features]
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("pos")]
    for j, x in enumerate(xs):
        aggs += [F.avg(x).alias(f"mu{j}"), F.stddev_pop(x).alias(f"sd{j}"), F.covar_pop(y, x).alias(f"cy{j}")]
        for i in range(j):
            aggs.append(F.covar_pop(xs[i], x).alias(f"cv{i}_{j}"))
    return df.groupBy(group).agg(*aggs)


def _start(d: dict, p: int, C: float) -> tuple:
    """Loss, gradient and Hessian at the class log-odds start, from moments."""
    n, pos = float(d["n"]), float(d["pos"])
    rate = pos / n
    sd = np.array([d[f"sd{j}"] or 0.0 for j in range(p)], dtype=float)
    sd[~(sd > 0)] = 1.0
    loss = -(pos * np.log(rate) + (n - pos) * np.log1p(-rate))
    grad = np.zeros(p + 1)
    grad[0] = n * rate - pos
    grad[1:] = -n * np.array([d[f"cy{j}"] or 0.0 for j in range(p)]) / sd
    # Standardised features have unit variance, or none when constant.
    corr = np.diag([1.0 if (d[f"sd{j}"] or 0.0) > 0 else 0.0 for j in range(p)])
    for j in range(p):
        for i in range(j):
            corr[i, j] = corr[j, i] = (d[f"cv{i}_{j}"] or 0.0) / (sd[i] * sd[j])
    curv = rate * (1.0 - rate)
    hess = np.zeros((p + 1, p + 1))
    hess[0, 0] = n * curv
    hess[1:, 1:] = n * curv * corr + np.diag(1.0 / (C * sd**2))
    return loss, grad, hess


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _evaluate(
    spark: SparkSession, df: DataFrame, group: str, features, label: str, states: dict, C: float
) -> dict:
    """Loss, gradient and Hessian at every group's trial point, in one pass.

    The per-row work is three projections written as SQL text (one call to
    the JVM each, however many features): standardised features and the
    margin; probability, residual, curvature and loss; then 1 + (p+1) +
    (p+1)(p+2)/2 plain sums per group.
    """
    p = len(features)
    rows = []
    for g, s in states.items():
        rows.append((g, *[float(v) for v in s.trial], *[float(v) for v in s.mu], *[float(v) for v in s.sd]))
    schema = ", ".join(
        [f"{_q(group)} string"]
        + [f"_c{j} double" for j in range(p + 1)]
        + [f"_mu{j} double" for j in range(p)]
        + [f"_sd{j} double" for j in range(p)]
    )
    params = spark.createDataFrame(rows, schema)
    # One parameter row per trained group: the side is as small as the group count.
    joined = df.join(F.broadcast(params), group)
    zs = [f"(cast({_q(f)} as double) - _mu{j}) / _sd{j} AS _z{j + 1}" for j, f in enumerate(features)]
    margin = " + ".join(["_c0"] + [f"_c{j + 1} * _z{j + 1}" for j in range(p)])
    stage1 = joined.selectExpr(
        _q(group), f"cast({_q(label)} as double) AS _y", *zs, *[f"_c{j}" for j in range(p + 1)]
    ).selectExpr(_q(group), "_y", *[f"_z{j}" for j in range(1, p + 1)], f"{margin} AS _m")
    stage2 = stage1.selectExpr(
        _q(group),
        *[f"_z{j}" for j in range(1, p + 1)],
        "1.0D / (1.0D + exp(-_m)) AS _p",
        "_y",
        "greatest(_m, 0.0D) + log1p(exp(-abs(_m))) - _y * _m AS _l",
    ).selectExpr(
        _q(group),
        *[f"_z{j}" for j in range(1, p + 1)],
        "_l",
        "_p - _y AS _r",
        "_p * (1.0D - _p) AS _w",
    )
    zc = ["1.0D"] + [f"_z{j}" for j in range(1, p + 1)]
    aggs = ["sum(_l) AS loss"] + [f"sum(_r * {zc[j]}) AS g{j}" for j in range(p + 1)]
    for a in range(p + 1):
        for b in range(a, p + 1):
            aggs.append(f"sum(_w * {zc[a]} * {zc[b]}) AS h{a}_{b}")
    out = {}
    for r in stage2.groupBy(group).agg(*[F.expr(a) for a in aggs]).collect():
        d = r.asDict()
        g = d[group]
        s = states[g]
        penalty = np.concatenate([[0.0], 1.0 / (C * s.sd**2)])
        grad = np.array([d[f"g{j}"] for j in range(p + 1)]) + penalty * s.trial
        hess = np.empty((p + 1, p + 1))
        for a in range(p + 1):
            for b in range(a, p + 1):
                hess[a, b] = hess[b, a] = d[f"h{a}_{b}"]
        hess += np.diag(penalty)
        loss = d["loss"] + 0.5 * float(np.sum(penalty * s.trial**2))
        out[g] = (loss, grad, hess)
    return out


def _newton_direction(hess: np.ndarray, grad: np.ndarray) -> np.ndarray:
    scale = 1.0 / np.sqrt(np.maximum(np.diag(hess), 1e-300))
    scaled = hess * np.outer(scale, scale)
    return scale * np.linalg.solve(scaled, scale * grad)


def fit_groups(
    spark: SparkSession,
    df: DataFrame,
    group: str,
    features,
    label: str,
    C: float = 1.0,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = 1e-13,
    stats: list | None = None,
    warm_start: tuple | None = None,
) -> dict:
    """Fit every group of ``df`` that holds both labels.

    Returns ``{group: GroupFit}`` for fitted groups.  ``stats`` may pass the
    rows of ``group_stats`` when the caller already has them; ``warm_start``
    ``(weights, intercept)`` starts every group from that model instead of 0.
    """
    features = list(features)
    p = len(features)
    if stats is None:
        stats = group_stats(df, group, features, label).collect()
    states = {}
    for r in stats:
        d = r.asDict()
        n, pos = int(d["n"]), int(d["pos"] or 0)
        if n == 0 or pos == 0 or pos == n:
            continue
        mu = np.array([d[f"mu{j}"] for j in range(p)], dtype=float)
        sd = np.array([d[f"sd{j}"] or 0.0 for j in range(p)], dtype=float)
        sd[~(sd > 0)] = 1.0
        # Start at the class log-odds: the optimum of the intercept-only model.
        coef = np.zeros(p + 1)
        coef[0] = np.log(pos / (n - pos))
        if warm_start is not None:
            w0, b0 = np.asarray(warm_start[0], dtype=float), float(warm_start[1])
            coef = np.concatenate([[b0 + float(np.dot(w0, mu))], w0 * sd])
        state = GroupFit(n=n, positives=pos, mu=mu, sd=sd, coef=coef, trial=coef.copy())
        if warm_start is None:
            # The moments already give this point's loss, gradient and
            # Hessian: take the first Newton step without a pass.
            state.loss, state.grad, state.hess = _start(d, p, C)
            state.direction = _newton_direction(state.hess, state.grad)
            state.iterations = 1
            state.trial = coef - state.direction
        states[d[group]] = state
    active = dict(states)
    for _ in range(max_iter * 4):
        if not active:
            break
        results = _evaluate(spark, df, group, features, label, active, C)
        for g, (loss, grad, hess) in results.items():
            s = active[g]
            decrease = 0.0 if s.direction is None else float(np.dot(s.grad, s.direction))
            accept = s.grad is None or loss <= s.loss - 1e-4 * s.step * decrease or s.step < 1e-12
            if not accept:
                s.step *= 0.5
                s.trial = s.coef - s.step * s.direction
                continue
            s.coef, s.loss, s.grad, s.hess = s.trial.copy(), loss, grad, hess
            s.iterations += 1
            s.direction = _newton_direction(hess, grad)
            decrement = float(np.dot(grad, s.direction))
            s.history.append((loss, decrement))
            if decrement <= tol * max(1.0, abs(loss)) or s.iterations >= max_iter:
                # Quadratic convergence: the last full step squares the
                # remaining error, so it is taken without another pass.
                s.coef = s.coef - s.direction
                s.converged = decrement <= tol * max(1.0, abs(loss))
                del active[g]
                continue
            s.step = 1.0
            s.trial = s.coef - s.direction
    return states


def margin_expr(weights, intercept, features) -> Column:
    """w . x + b with per-row weight columns ``weights[j]`` and ``intercept``."""
    m = F.col(intercept) if isinstance(intercept, str) else intercept
    for j, f in enumerate(features):
        w = F.col(weights)[j] if isinstance(weights, str) else weights[j]
        m = m + w * F.col(f).cast("double")
    return m
