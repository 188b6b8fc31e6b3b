"""Test warehouse constants. Each result has a large text payload, so shuffle bytes reveal full-row shuffles."""

import random
from tests.support.archives import results

RACES, TEXT_BYTES = 200, 2000
SEASON_BY_RACE = dict.fromkeys(range(RACES), 2020)
