"""A user processor written in NumPy: the analysis's weighted jet-mass histogram.

This module is what a user ships to the workers: it only needs NumPy and pandas
and is called once per chunk with that chunk's columns in entry order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

N_BINS = 20
LO, HI = 0.0, 200.0


class MassHistogramProcessor:
    """Weighted jet-mass histogram after the analysis cut, one partial per chunk."""

    columns = ("passJson", "AK8Puppijet0_pt", "AK8Puppijet0_msd", "scale1fb")
    keys = ("bin",)

    def process(self, chunk: dict[str, np.ndarray], size: int, dataset: str) -> pd.DataFrame:
        pt = chunk["AK8Puppijet0_pt"].astype(np.float64)
        cut = (chunk["passJson"] == 1) & (pt >= 450.0)
        x = chunk["AK8Puppijet0_msd"].astype(np.float64)[cut]
        w = chunk["scale1fb"].astype(np.float64)[cut]
        keep = ~np.isnan(x)
        x, w = x[keep], w[keep]
        width = (HI - LO) / N_BINS
        with np.errstate(invalid="ignore"):
            b = np.where(x < LO, 0, np.where(x >= HI, N_BINS + 1, np.floor((x - LO) / width) + 1)).astype(np.int64)
        n = np.bincount(b, minlength=N_BINS + 2)
        sumw = np.bincount(b, weights=w, minlength=N_BINS + 2)
        sumw2 = np.bincount(b, weights=w * w, minlength=N_BINS + 2)
        nz = np.nonzero(n)[0]
        return pd.DataFrame(
            {"bin": nz.astype(np.int64), "n": n[nz].astype(np.int64), "sumw": sumw[nz], "sumw2": sumw2[nz]}
        )


class HistogramAccumulator:
    """An opaque, addable result object: per dataset, arrays of n, sumw and sumw2 per bin."""

    def __init__(self, n_bins: int = N_BINS + 2):
        self.n_bins = n_bins
        self.cells: dict[str, np.ndarray] = {}

    def fill(self, dataset: str, part: pd.DataFrame) -> "HistogramAccumulator":
        cell = self.cells.setdefault(dataset, np.zeros((3, self.n_bins)))
        idx = part["bin"].to_numpy()
        cell[0, idx] += part["n"].to_numpy()
        cell[1, idx] += part["sumw"].to_numpy()
        cell[2, idx] += part["sumw2"].to_numpy()
        return self

    def __iadd__(self, other: "HistogramAccumulator") -> "HistogramAccumulator":
        for ds, cell in other.cells.items():
            if ds in self.cells:
                self.cells[ds] = self.cells[ds] + cell
            else:
                self.cells[ds] = cell.copy()
        return self

    def __add__(self, other: "HistogramAccumulator") -> "HistogramAccumulator":
        out = HistogramAccumulator(self.n_bins)
        out += self
        out += other
        return out

    def rows(self) -> list[tuple]:
        out = []
        for ds, cell in sorted(self.cells.items()):
            for b in np.nonzero(cell[0])[0]:
                out.append((ds, int(b), int(cell[0, b]), float(cell[1, b]), float(cell[2, b])))
        return out
