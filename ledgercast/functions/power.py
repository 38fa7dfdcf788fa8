"""Shifted Box-Cox power transform and its inverse, as column expressions.

The transform is applied to ``x + 0.01`` so zero counts stay finite; the
inverse used for scoring does not remove the shift again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgercast.config import BOXCOX_SHIFT


def _lam(lmbda) -> Column:
    return lmbda if isinstance(lmbda, Column) else F.lit(float(lmbda))


def boxcox(x: Column, lmbda, shift: float = BOXCOX_SHIFT) -> Column:
    """``((x + shift)^λ - 1) / λ``, or ``ln(x + shift)`` at λ = 0.

    Null stays null and a non-positive shifted value gives null.
    """
    lam = _lam(lmbda)
    xs = x.cast("double") + F.lit(shift)
    logx = F.log(xs)
    return F.when(xs > 0, F.when(lam == 0, logx).otherwise(F.expm1(lam * logx) / lam))


def boxcox_unshifted(x: Column, lmbda) -> Column:
    return boxcox(x, lmbda, shift=0.0)


def inverse_boxcox(y: Column, lmbda) -> Column:
    """``(λy + 1)^(1/λ)``, or ``exp(y)`` at λ = 0; the shift stays in.

    Where ``λy + 1 < 0`` the value is 0 for λ > 0 and null for λ < 0.
    """
    lam = _lam(lmbda)
    base = lam * y + 1
    powered = F.pow(base, 1 / lam)
    return F.when(y.isNull(), None).when(lam == 0, F.exp(y)).when(base >= 0, powered).when(lam > 0, F.lit(0.0))
