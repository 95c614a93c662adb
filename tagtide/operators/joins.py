"""Salted and broadcast joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

BROADCAST_BYTES = 32 * 2**20


def deterministic_salt(id_col: Column | str, n_salts: Column | int = 256) -> Column:
    """Hash ``id_col`` to a salt in ``[0, n_salts)`` that is stable across task retries."""
    return pmod(xxhash64(id_col), lit(n_salts))


def salted_join(
    df: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``side``, salting the join keys of ``df`` with ``salt``.

    Each ``side`` row is replicated only for the salts that occur with its key, so rare keys stay
    cheap however finely hot keys are split. ``how`` is ``"inner"`` or ``"left"``.
    """
    salted_df = df.withColumn("_salt", xxhash64(salt))
    salted_keys_df = salted_df.select(*keys, "_salt").distinct()
    return salted_df.join(
        salted_keys_df.join(side, list(keys)), [*keys, "_salt"], how
    ).drop("_salt")


def fits_broadcast(side: DataFrame, limit_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether ``side`` is small enough to broadcast. Runs one job to estimate its size."""
    size_bytes = side.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= limit_bytes


class LookupTable:
    """A lookup table that uses a broadcast join if small enough and a salted join otherwise."""

    def __init__(
        self, side: DataFrame, keys: Sequence[str], limit_bytes: int = BROADCAST_BYTES
    ):
        self.side = side
        self.keys = list(keys)
        self.is_small = fits_broadcast(side, limit_bytes)

    def attach(self, df: DataFrame, salt: Column, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table; see :func:`salted_join` for the arguments."""
        if self.is_small:
            return df.join(broadcast(self.side), self.keys, how)
        return salted_join(df, self.side, self.keys, salt, how)
