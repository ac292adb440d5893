"""Keys: reproducible sampling hashes and tree ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_hash(seed: int, *parts: Column | str) -> Column:
    """md5 hex of the decimal seed and the parts joined by '|' (a seeded random order)."""
    cols = [F.lit(str(seed))] + [F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts]
    return F.md5(F.concat_ws("|", *cols))


def tree_key(site_type: Column | str, site_no: Column | str) -> Column:
    """Tree id: the site type letter followed by the decimal site number."""
    st = F.col(site_type) if isinstance(site_type, str) else site_type
    sn = F.col(site_no) if isinstance(site_no, str) else site_no
    return F.concat(st, sn.cast("string"))
