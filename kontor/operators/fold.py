"""The settlement step: apply one account's transactions to its balance, in order.

Whether a transaction is accepted depends on which earlier transactions of the
same account were accepted, so the step is a sequential fold per account and
not a running sum. The step here works on plain integers: amounts in
millionths, balances in cents, times in epoch milliseconds. Everything around
it (validation, ordering, reason texts, decimals, JSON) stays in Spark
expressions.

State per account is ``(balance_cents, mark, updated)``. The first matching
rule decides each transaction:

1. ``mark > processed_timestamp``: rejected as stale, state unchanged;
2. a debit larger than the balance (unrounded amount): rejected, unchanged;
3. a debit: balance minus amount, rounded to cents with halves toward zero;
4. a credit: balance plus amount, rounded the same way;
5. anything else (no type, unknown type): failed, unchanged.

Accepted transactions move the mark to their ``processed_timestamp`` and the
update time to their clock value.
"""

from __future__ import annotations

import numpy as np

from kontor.schemas import (
    OUTCOME_CREDIT,
    OUTCOME_DEBIT,
    OUTCOME_INSUFFICIENT,
    OUTCOME_STALE,
    OUTCOME_UNMATCHED,
)

TYPE_OTHER = 0
TYPE_CREDIT = 1
TYPE_DEBIT = 2

_CENT = 10_000
_HALF = 5_000


def fold_rows(types, values, stamps, clocks, state, starts=None, inits=None, opening=None):
    """Run the settlement rules over rows that are already in order.

    ``types``, ``values`` (millionths), ``stamps`` and ``clocks`` are equal-length
    lists. ``state`` is the ``(balance_cents, mark, updated)`` before the first
    row. ``starts[i]`` true resets the state to zeros before row ``i`` (a new
    account begins); ``inits[i]`` true makes row ``i`` a stored-balance row whose
    state ``opening`` supplies and which yields no decision (outcome 0).

    Returns four lists (outcome, balance_cents, mark, updated), each the state
    after the row, and the final state.
    """
    n = len(types)
    out_o = [0] * n
    out_b = [0] * n
    out_m = [0] * n
    out_u = [0] * n
    b, m, u = state
    for i in range(n):
        if starts is not None and starts[i]:
            b = m = u = 0
        if inits is not None and inits[i]:
            b = opening[0][i]
            m = opening[1][i]
            u = opening[2][i]
            out_b[i] = b
            out_m[i] = m
            out_u[i] = u
            continue
        t = stamps[i]
        if m > t:
            o = OUTCOME_STALE
        else:
            k = types[i]
            if k == TYPE_DEBIT:
                x = b * _CENT - values[i]
                if x < 0:
                    o = OUTCOME_INSUFFICIENT
                else:
                    # a covered debit never leaves the balance below zero
                    q, r = divmod(x, _CENT)
                    b = q + 1 if r > _HALF else q
                    m = t
                    u = clocks[i]
                    o = OUTCOME_DEBIT
            elif k == TYPE_CREDIT:
                x = b * _CENT + values[i]
                if x >= 0:
                    q, r = divmod(x, _CENT)
                    b = q + 1 if r > _HALF else q
                else:
                    q, r = divmod(-x, _CENT)
                    b = -(q + 1) if r > _HALF else -q
                m = t
                u = clocks[i]
                o = OUTCOME_CREDIT
            else:
                o = OUTCOME_UNMATCHED
        out_o[i] = o
        out_b[i] = b
        out_m[i] = m
        out_u[i] = u
    return out_o, out_b, out_m, out_u, (b, m, u)


# ---------------------------------------------------------------- vectorised runs

_NEG = np.iinfo(np.int64).min
# Balances below this many cents keep every intermediate of the vectorised path
# (cents * 10**4, plus an amount below 10**18) inside 64-bit integers.
_SAFE_CENTS = 9 * 10 ** 14


def _optimistic(ty, v, t, c, b, m, u):
    """Settle a stretch assuming every typed row is accepted; find the first row
    where that fails (stale, overdraft, or an exact half cent that needs the
    sign-aware rounding). Returns (accepted, outcome, balance, mark, update).
    """
    typed = ty != TYPE_OTHER
    signed = np.where(ty == TYPE_CREDIT, v, -v)
    tie = typed & (np.mod(signed, _CENT) == _HALF)
    delta = np.where(typed, np.floor_divide(signed + _HALF, _CENT), 0)
    after = b + np.cumsum(delta)
    before = after - delta
    stamps = np.maximum.accumulate(np.where(typed, t, _NEG))
    mark_before = np.empty_like(stamps)
    mark_before[0] = m
    mark_before[1:] = np.maximum(m, stamps[:-1])
    stale = mark_before > t
    short = (ty == TYPE_DEBIT) & (before * _CENT < v)
    bad = typed & (stale | short | tie)
    k = int(np.argmax(bad)) if bad.any() else len(ty)
    if k == 0:
        return 0, None, None, None, None
    outcome = np.where(typed[:k], np.where(ty[:k] == TYPE_CREDIT, OUTCOME_CREDIT, OUTCOME_DEBIT),
                       np.where(stale[:k], OUTCOME_STALE, OUTCOME_UNMATCHED))
    mark = np.maximum(m, stamps[:k])
    last = np.maximum.accumulate(np.where(typed[:k], np.arange(k), -1))
    upd = np.where(last >= 0, c[:k][np.maximum(last, 0)], u)
    return k, outcome, after[:k], mark, upd


def fold_arrays(types, values, stamps, clocks, state, starts=None, inits=None, opening=None,
                min_run: int = 512):
    """:func:`fold_rows` over numpy arrays, with a vectorised path for long accounts.

    Accounts (runs between ``starts``) shorter than ``min_run`` rows use the
    scalar step. A longer account is settled in stretches that assume every
    typed row is accepted: the assumption is checked, the accepted prefix is
    written at once and the first exception (stale, overdraft, exact half
    cent) goes through the scalar step. Stretches grow while they succeed and
    the scalar step takes over where exceptions are dense. Results equal
    :func:`fold_rows` exactly.
    """
    n = len(types)
    edges = [0] if starts is None else np.flatnonzero(starts).tolist()
    if not edges or edges[0] != 0:
        edges = [0] + edges
    edges.append(n)
    longest = max(e - s for s, e in zip(edges[:-1], edges[1:])) if n else 0
    if longest < min_run:
        o, b, m, u, state = fold_rows(types.tolist(), values.tolist(), stamps.tolist(), clocks.tolist(),
                                      state, None if starts is None else starts.tolist(),
                                      None if inits is None else inits.tolist(),
                                      None if opening is None else tuple(x.tolist() for x in opening))
        return (np.asarray(o, dtype=np.int8), np.asarray(b, dtype=np.int64), np.asarray(m, dtype=np.int64),
                np.asarray(u, dtype=np.int64), state)
    out_o = np.zeros(n, dtype=np.int8)
    out_b = np.zeros(n, dtype=np.int64)
    out_m = np.zeros(n, dtype=np.int64)
    out_u = np.zeros(n, dtype=np.int64)

    def scalar(lo, hi, st):
        o, b, m, u, st = fold_rows(types[lo:hi].tolist(), values[lo:hi].tolist(), stamps[lo:hi].tolist(),
                                   clocks[lo:hi].tolist(), st)
        out_o[lo:hi], out_b[lo:hi], out_m[lo:hi], out_u[lo:hi] = o, b, m, u
        return st

    for s, e in zip(edges[:-1], edges[1:]):
        if starts is not None and starts[s]:
            state = (0, 0, 0)
        pos = s
        if inits is not None and inits[s]:
            state = (int(opening[0][s]), int(opening[1][s]), int(opening[2][s]))
            out_b[s], out_m[s], out_u[s] = state
            pos = s + 1
        if e - pos < min_run:
            state = scalar(pos, e, state)
            continue
        window = min_run
        stretch = 256
        while pos < e:
            hi = min(e, pos + window)
            b, m, u = state
            if abs(b) >= _SAFE_CENTS:
                state = scalar(pos, hi, state)
                pos = hi
                continue
            k, o, bal, mark, upd = _optimistic(types[pos:hi], values[pos:hi], stamps[pos:hi],
                                               clocks[pos:hi], b, m, u)
            if k and np.abs(bal).max() >= _SAFE_CENTS:
                state = scalar(pos, hi, state)
                pos = hi
                continue
            if k:
                out_o[pos:pos + k], out_b[pos:pos + k] = o, bal
                out_m[pos:pos + k], out_u[pos:pos + k] = mark, upd
                state = (int(bal[-1]), int(mark[-1]), int(upd[-1]))
            pos += k
            if pos == hi:
                window = min(window * 4, 1 << 16)
                continue
            # the exception itself; where exceptions come thick, a scalar stretch
            # that doubles while vectorised attempts keep failing early
            if k >= 256:
                stretch = 256
                stop = pos + 1
            else:
                stop = pos + stretch
                stretch = min(stretch * 2, 1 << 16)
            stop = min(e, stop)
            state = scalar(pos, stop, state)
            pos = stop
            window = max(min_run, k * 4)
    return out_o, out_b, out_m, out_u, state
