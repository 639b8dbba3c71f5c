"""Leading eigenpairs of a symmetric matrix that is known only by its products with vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Steps of the inner solver before the search space is used again.
INNER_STEPS = 4
EPSILON = np.finfo(float).eps


def minres(apply: Callable[[np.ndarray], np.ndarray], b: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system for each column of `b`, all advanced by the same products."""
    positive = lambda x: np.where(x > 0, x, 1.0)
    x, older, newer, v_before = np.zeros_like(b), np.zeros_like(b), np.zeros_like(b), np.zeros_like(b)
    beta = np.linalg.norm(b, axis=0)
    v, left = b / positive(beta), beta.copy()
    beta = np.zeros_like(beta)
    cos, cos_before, sin, sin_before = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        product = apply(v)
        alpha = np.sum(v * product, axis=0)
        product -= alpha * v + beta * v_before
        beta_next = np.linalg.norm(product, axis=0)
        diagonal = cos * alpha - cos_before * sin * beta
        scale = np.hypot(diagonal, beta_next)
        above, two_above = sin * alpha + cos_before * cos * beta, sin_before * beta
        cos_before, sin_before = cos, sin
        cos, sin = np.where(scale > 0, diagonal / positive(scale), 1.0), np.where(scale > 0, beta_next / positive(scale), 0.0)
        older, newer = newer, np.where(scale > 0, (v - two_above * older - above * newer) / positive(scale), 0.0)
        x += cos * left * newer
        left = -sin * left
        v_before, v, beta = v, product / positive(beta_next), beta_next
    return x


def orthonormal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns of `new` add to the given orthonormal bases."""
    kept = np.zeros((len(new), 0))
    for column in new.T:
        size = np.linalg.norm(column)
        for _ in range(3):  # rounding leaves parts of the bases after the first pass
            for basis in (*bases, kept):
                column = column - basis @ (basis.T @ column)
        left = np.linalg.norm(column)
        if left > 1e3 * EPSILON * size:
            kept = np.column_stack([kept, column / left])
    return kept


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dimensions: int, wanted: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues, falling, and their unit eigenvectors as columns, by the Jacobi-Davidson method.

    `product` multiplies the matrix by a few columns at once. Each round takes
    the best approximations within the search space, and extends the space by
    corrections of all those that are not exact yet. A pair is locked once its
    residual is down to rounding, and the search goes on at right angles to it.
    """
    wanted = min(wanted, dimensions)
    locked, locked_values = np.zeros((dimensions, 0)), np.zeros(0)
    most = min(dimensions, 8 * wanted + 8)
    space = orthonormal(np.random.default_rng(seed).standard_normal((dimensions, min(dimensions, 4 * wanted))))
    images = product(space)
    norm = 0.0
    while True:
        values, turns = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        norm = max(norm, abs(values).max(initial=0.0))
        vectors, vector_images = space @ turns, images @ turns
        missing = wanted - locked.shape[1]
        residuals = vector_images - vectors * values
        residuals -= locked @ (locked.T @ residuals)
        exact = np.linalg.norm(residuals, axis=0) <= dimensions * EPSILON * norm
        whole = space.shape[1] + locked.shape[1] == dimensions  # nothing is left outside the space
        ready = missing if whole else int(np.argmin(np.append(exact[:missing], False)))
        if ready:
            locked, locked_values = np.column_stack([locked, vectors[:, :ready]]), np.append(locked_values, values[:ready])
            vectors, vector_images, values, residuals = vectors[:, ready:], vector_images[:, ready:], values[ready:], residuals[:, ready:]
            missing -= ready
            if not missing:
                break
        if vectors.shape[1] + missing + wanted > most:
            vectors, vector_images = vectors[:, : most // 2], vector_images[:, : most // 2]
        open_pairs = slice(0, max(1, min(missing + wanted, vectors.shape[1])))  # as many again cost no further product
        found, shifts = np.column_stack([locked, vectors[:, open_pairs]]), values[open_pairs]
        outside = lambda v: v - found @ (found.T @ v)
        corrections = minres(lambda v: outside(product(outside(v)) - v * shifts), -outside(residuals[:, open_pairs]), INNER_STEPS)
        new = orthonormal(corrections, locked, vectors)
        if not new.shape[1]:
            new = orthonormal(np.random.default_rng(seed + vectors.shape[1]).standard_normal((dimensions, missing)), locked, vectors)
        space, images = np.column_stack([vectors, new]), np.column_stack([vector_images, product(new)])
    order = np.argsort(-locked_values, kind="stable")
    return locked_values[order], locked[:, order]
