"""An example toolkit that treats SMILES as plain text. Use it as a template for wrapping a chemistry library."""

import re
import string
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession

from ringwright.plans.export.jobs import toolkit_export
from ringwright.sources.tables import Tables


class BranchToolkit:
    """A toolkit that uses text hashes as keys, the longest segment as parent, and innermost branches as fragments."""

    def __init__(self) -> None:
        self._branch = re.compile(r"\(([^()]+)\)")
        self._ascii_upper = str.maketrans(
            string.ascii_lowercase, string.ascii_uppercase
        )

    def read(self, text: str) -> str:
        """Return the text unchanged, as this toolkit represents molecules as strings."""
        return text

    def keys(self, molecule: str) -> list[str]:
        """Return one key per layer: the MD5 of the text prefixed with the layer number."""
        if not molecule:
            raise ValueError("the text is empty")
        return [
            md5(f"{layer}{molecule}".encode()).hexdigest() for layer in (1, 2, 3, 4)
        ]

    def standardise(self, molecule: str) -> str:
        """Return the longest dot-separated segment."""
        longest, *others = sorted(molecule.split("."), key=len, reverse=True)
        if others and len(others[0]) == len(longest):
            raise ValueError("several segments are the longest")
        return longest

    def fragments(self, molecule: str) -> list[tuple[str, str]]:
        """Return the innermost branches from left to right, each keyed by its uppercase form."""
        if molecule.count("(") != molecule.count(")"):
            raise ValueError("the parentheses do not pair up")
        return [
            (branch.translate(self._ascii_upper), branch)
            for branch in self._branch.findall(molecule)
        ]


def plugin_profile_export(
    spark: SparkSession, data: Tables, output: str | None = None
) -> DataFrame:
    """Export the sample registry using ``BranchToolkit``."""
    return toolkit_export(spark, data, BranchToolkit, output)
