import numpy as np
import pandas as pd

from tagsift.llm.shingle_join import SKETCH_WORDS, meeting_pairs, sketch


def test_near_copies_are_first_connected_by_fewer_pairs_than_there_are_copies():
    copies = 60
    common = np.arange(1, 200, dtype=np.uint64)
    sets = [np.append(common, np.uint64(1000 + i)) for i in range(copies)]
    rows = pd.DataFrame(
        {
            "entry": [entry for entry in (5, 6) for _ in sets],
            "low": 0,
            "high": 0,
            "own": 0,
            "n": len(common) + 1,
            "set_id": [*range(copies)] * 2,
            "top": [*range(copies)] * 2,
            "sketch": [sketch(s, 64 * SKETCH_WORDS) for s in sets] * 2,
            "entries": [[5, 6]] * copies * 2,
        }
    )
    assert len(meeting_pairs(rows, 80)) == copies * (copies - 1) // 2
    pairs = meeting_pairs(rows, 80, spanning=True).drop_duplicates()
    assert len(pairs) == copies - 1
    reached = {0}
    for _ in range(copies):
        reached |= {x for pair in pairs.itertuples(index=False) if reached & set(pair) for x in pair}
    assert reached == set(range(copies))
