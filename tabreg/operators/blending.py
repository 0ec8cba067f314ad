"""Mixing several models' estimates with weights that sum to 1 and give the least squared error."""

from __future__ import annotations

import numpy as np


def blend_weights(errors: np.ndarray) -> np.ndarray:
    """w >= 0 with sum 1 and the least w'Ew, where E holds the mean products of the models' errors.

    Up to its scale, w minimises u'Eu / 2 - sum(u) over u >= 0. Models join one at a time while that
    lowers the error; a model whose weight would turn negative leaves again.
    """
    m = len(errors)
    e = errors / max(float(np.trace(errors)), 1e-300) + 1e-13 * np.eye(m)
    u, used = np.zeros(m), np.zeros(m, bool)
    for _ in range(10 * m):
        gain = np.where(used, -np.inf, 1 - e @ u)
        if gain.max() <= 1e-10:
            break
        used[gain.argmax()] = True
        while used.any():
            target = np.zeros(m)
            target[used] = np.linalg.solve(e[np.ix_(used, used)], np.ones(used.sum()))
            if (target[used] > 0).all():
                u = target
                break
            falls = used & (target <= 0)
            step = np.min(u[falls] / (u[falls] - target[falls]))
            u = np.maximum(u + step * (target - u), 0)
            used &= ~(falls & (u <= 1e-14 * u.max(initial=1.0)))
    # Rounding must not leave the mix behind its best member.
    choices = np.vstack([u / u.sum(), np.eye(m)])
    return choices[np.argmin(np.einsum("ki,ij,kj->k", choices, errors, choices))]
