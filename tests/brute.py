"""Plain NumPy / pandas restatements used as brute-force checks in tests."""

from __future__ import annotations

import numpy as np
import pandas as pd

BLANKS = "\u0009\u000a\u000b\u000c\u000d \u0085                 　"


def strip(s):
    return s if s is None or (isinstance(s, float) and np.isnan(s)) else s.strip(BLANKS)


def clean_plays(raw: pd.DataFrame) -> pd.DataFrame:
    df = raw.copy()
    df["user_id"] = df["user_id"].map(strip)
    df["song_id"] = df["song_id"].map(strip)
    df = df.sort_values("ordinal")
    return df.drop_duplicates(subset=["user_id", "song_id"], keep="first")


def known_vectors(plays: pd.DataFrame) -> tuple[np.ndarray, list[str], list[str]]:
    known = plays.dropna(subset=["user_id", "song_id"]).copy()
    known["v"] = known["play_count"].fillna(0).astype(np.int64)
    users = sorted(known["user_id"].unique())
    songs = sorted(known["song_id"].unique())
    ui = {u: i for i, u in enumerate(users)}
    si = {s: i for i, s in enumerate(songs)}
    m = np.zeros((len(users), len(songs)), dtype=np.int64)
    m[known["user_id"].map(ui).to_numpy(), known["song_id"].map(si).to_numpy()] = known["v"].to_numpy()
    return m, users, songs


def cosine_matrix(m: np.ndarray) -> np.ndarray:
    dots = (m @ m.T).astype(np.float64)
    n2 = (m * m).sum(axis=1).astype(np.float64)
    den = np.sqrt(np.outer(n2, n2))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(den > 0, dots / den, 0.0)


def neighbour_order(sims: np.ndarray, u: int) -> list[int]:
    """Other users by similarity desc (rounded to 12 places), ties by index (= id order)."""
    others = [v for v in range(sims.shape[0]) if v != u]
    return sorted(others, key=lambda v: (-round(float(sims[u, v]), 12), v))


def walk_recommend(m: np.ndarray, sims: np.ndarray, u: int, n: int) -> list[tuple[int, int]]:
    """(song index, neighbour position) by walking neighbours until n songs are found."""
    heard = set(np.nonzero(m[u] > 0)[0])
    found: dict[int, int] = {}
    for pos, v in enumerate(neighbour_order(sims, u), start=1):
        if len(found) >= n:
            break
        for s in sorted(np.nonzero(m[v] > 0)[0]):
            if s not in heard and s not in found:
                found[s] = pos
    ordered = sorted(found.items(), key=lambda kv: (kv[1], kv[0]))
    return ordered[:n]
