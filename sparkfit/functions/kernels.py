"""Kernel functions, both as Spark column expressions and as NumPy block computations.

The column form works on named feature columns of two sides of a join and stays inside
whole-stage code generation. The NumPy form computes a whole block of kernel values for an
Arrow batch of rows against a bounded set of prototypes; it backs scoring, where a
weighted sum over prototypes is a matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkfit.schema import KNOWN_KERNELS


def dot(a: list[Column], b: list[Column]) -> Column:
    out = a[0] * b[0]
    for x, y in zip(a[1:], b[1:]):
        out = out + x * y
    return out


def squared_distance(a: list[Column], b: list[Column]) -> Column:
    out = (a[0] - b[0]) * (a[0] - b[0])
    for x, y in zip(a[1:], b[1:]):
        out = out + (x - y) * (x - y)
    return out


def linear_kernel(a: list[Column], b: list[Column]) -> Column:
    """<a, b>."""
    return dot(a, b)


def polynomial_kernel(a: list[Column], b: list[Column], offset: float, degree: int) -> Column:
    """(offset + <a, b>) ** degree, on the number (never a matrix power)."""
    return F.pow(F.lit(float(offset)) + dot(a, b), F.lit(float(degree)))


def rbf_kernel(a: list[Column], b: list[Column], sigma: float) -> Column:
    """exp(-||a - b||^2 / (2 sigma^2))."""
    return F.exp(-squared_distance(a, b) / F.lit(2.0 * sigma * sigma))


def np_squared_distance(X: np.ndarray, W: np.ndarray) -> np.ndarray:
    """n x r matrix of sum_i (x_i - w_i)^2, by direct differences (never negative)."""
    diff = X[:, None, :] - W[None, :, :]
    return np.einsum("nrd,nrd->nr", diff, diff)


@dataclass(frozen=True)
class Kernel:
    """A bound kernel: a known name with its parameters, or a caller-supplied function.

    ``block(X, W)`` returns the n x r matrix k(x_i, w_j); ``column(a, b)`` the value of one
    pair of feature-column lists.
    """

    name: str
    sigma: float | None = None
    degree: int | None = None
    offset: float | None = None
    block_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = field(default=None, compare=False)
    column_fn: Callable[[list[Column], list[Column]], Column] | None = field(default=None, compare=False)

    def block(self, X: np.ndarray, W: np.ndarray) -> np.ndarray:
        if self.block_fn is not None:
            return self.block_fn(X, W)
        if self.name == "linear":
            return X @ W.T
        if self.name == "polynomial":
            return np.power(self.offset + X @ W.T, self.degree)
        if self.name == "RBF":
            return np.exp(-np_squared_distance(X, W) / (2.0 * self.sigma * self.sigma))
        raise ValueError(f"unknown kernel {self.name!r}")

    def column(self, a: list[Column], b: list[Column]) -> Column:
        if self.column_fn is not None:
            return self.column_fn(a, b)
        if self.name == "linear":
            return linear_kernel(a, b)
        if self.name == "polynomial":
            return polynomial_kernel(a, b, self.offset, self.degree)
        if self.name == "RBF":
            return rbf_kernel(a, b, self.sigma)
        raise ValueError(f"kernel {self.name!r} has no column form")

    @property
    def block_cells(self) -> int:
        """Elements of temporary storage per kernel value (for batch sizing)."""
        return 8 if self.name == "RBF" or self.block_fn is not None else 1


def kernel_by_name(name: str, sigma: float | None = None, degree: int | None = None,
                   offset: float | None = None) -> Kernel:
    """Bind a known kernel name ('linear', 'RBF', 'polynomial'; exact spelling) to its parameters."""
    if name == "linear":
        return Kernel("linear")
    if name == "RBF":
        if sigma is None or not sigma > 0:
            raise ValueError(f"RBF kernel needs sigma > 0, got {sigma!r}")
        return Kernel("RBF", sigma=float(sigma))
    if name == "polynomial":
        if degree is None or offset is None:
            raise ValueError("polynomial kernel needs degree and offset")
        return Kernel("polynomial", degree=int(degree), offset=float(offset))
    raise ValueError(f"unknown kernel {name!r}; known kernels are {KNOWN_KERNELS}")


def custom_kernel(name: str, block_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
                  column_fn: Callable[[list[Column], list[Column]], Column] | None = None) -> Kernel:
    """A caller-supplied kernel: ``block_fn(X, W)`` gives the n x r kernel matrix."""
    return Kernel(name, block_fn=block_fn, column_fn=column_fn)


def laplacian_block(X: np.ndarray, W: np.ndarray) -> np.ndarray:
    """exp(-sum_i |x_i - w_i|)."""
    return np.exp(-np.abs(X[:, None, :] - W[None, :, :]).sum(axis=2))


def laplacian_column(a: list[Column], b: list[Column]) -> Column:
    total = F.abs(a[0] - b[0])
    for x, y in zip(a[1:], b[1:]):
        total = total + F.abs(x - y)
    return F.exp(-total)


LAPLACIAN = custom_kernel("laplacian", laplacian_block, laplacian_column)


SQUARED_DISTANCE = custom_kernel("squared_distance", np_squared_distance, squared_distance)
