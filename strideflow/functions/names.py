"""Column names: plain forms of manifest names, and quoting for awkward ones."""

from __future__ import annotations

import re

_NON_ALNUM = re.compile(r"[^A-Za-z0-9]+")


def plain_name(name: str) -> str:
    """Lower case, each run of characters other than letters and digits made one '_',
    none at either end: 'fBodyAcc-bandsEnergy()-1,8.1' -> 'fbodyacc_bandsenergy_1_8_1'."""
    return _NON_ALNUM.sub("_", name.lower()).strip("_")


def quoted(name: str) -> str:
    """Backtick-quote a name so dots and commas are not read as struct access."""
    return "`" + name.replace("`", "``") + "`"
