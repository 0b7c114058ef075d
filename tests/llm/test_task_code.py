"""Task code is serialized with the job, so it must unpickle on executors without this package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from claimflow.llm.bpe import Codec
from claimflow.llm.deobfuscation import TextRestorer
from claimflow.llm.language_id import LanguageProfiles
from claimflow.llm.ngram_tables import NgramTable
from claimflow.llm.page_outline import Outline
from claimflow.llm.resemblance import sketches
from claimflow.llm.shared_lookup import SharedLookup
from claimflow.llm.spilled_runs import PairCounts
from claimflow.llm.squares import maximal_runs
from claimflow.llm.token_groups import Aligner

CLASSES = [
    Aligner,
    Codec,
    NgramTable,
    LanguageProfiles,
    Outline,
    PairCounts,
    TextRestorer,
    SharedLookup,
]
LOAD_WITHOUT_THE_PACKAGE = (
    "import pickle, sys; sys.modules['claimflow'] = None; pickle.load(sys.stdin.buffer)"
)


def test_task_code_unpickles_without_importing_package():
    payload = cloudpickle.dumps([*CLASSES, maximal_runs, sketches])
    subprocess.run(
        [sys.executable, "-c", LOAD_WITHOUT_THE_PACKAGE], input=payload, check=True
    )
