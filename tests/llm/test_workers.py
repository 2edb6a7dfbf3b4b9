from civicgrid.llm.workers import Memo, _held, held, release


def test_a_worker_keeps_the_latest_object_only():
    first = held("a", list)
    assert held("a", list) is first
    held("b", dict)
    assert list(_held) == ["b"] and held("a", list) is not first
    release()
    assert not _held


def test_a_memo_stays_within_its_bytes_and_keeps_what_is_used():
    asked = []
    memo = Memo(lambda key: asked.append(key) or key.encode(), limit=20 * (Memo.ENTRY + 8))
    for i in range(200):
        assert memo["used"] == b"used" and memo[f"n{i:03}"] == f"n{i:03}".encode()
    assert asked.count("used") == 1 and len(memo) + len(memo.old) <= 20
