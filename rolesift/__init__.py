"""Keyword profiles of job titles and résumé matching on Apache Spark.

Package layers, from highest to lowest:

* ``plans`` defines the named queries over a directory of input tables.
* ``jobs`` contains the entry points that read input paths and write results; ``cli`` exposes them as commands.
* ``streaming`` and ``sources`` read and write streams, tables, files and models.
* ``operators`` transforms DataFrames and fits models.
* ``functions`` contains column expressions, and ``kernels`` contains the NumPy routines that run inside tasks.
"""

from rolesift.operators.bank import Bank, RoleModel
from rolesift.operators.matching import Matcher
from rolesift.operators.profiles import TitleProfiles
from rolesift.operators.segmentation import Segmenter, words_of_postings
from rolesift.settings import Limits, Training
from rolesift.sources.tables import read_table

__all__ = [
    "Bank",
    "Limits",
    "Matcher",
    "RoleModel",
    "Segmenter",
    "TitleProfiles",
    "Training",
    "read_table",
    "words_of_postings",
]
__version__ = "0.1.0"
