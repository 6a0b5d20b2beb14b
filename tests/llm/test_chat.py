"""Which logged conversations stay, against a plain version. All turns are made up for these tests."""

import random

from herdlake.llm import chat


def test_long_conversations_are_spread_and_stay_whole(spark):
    chance = random.Random(3)
    talks = {n: [(chance.choice([None, "user"]), chance.choice("ab")) for _ in range(chance.choice([1, 2, 3]))] for n in range(200)}
    talks[None] = [("user", str(n % 7)) for n in range(3000)]
    talks |= {1000 + n: talks[None][:n] for n in (1, 999, 1000, 2999, 3000)} | {2000: [*talks[None][:2000], ("user", "else")]}
    rows = [(conv, turn, role, text) for conv, said in talks.items() for turn, (role, text) in enumerate(said)]
    chance.shuffle(rows)

    spoken = {conv: tuple(said) for conv, said in talks.items()}
    begun = {said[:n] for said in spoken.values() for n in range(1, len(said))}
    least = {}
    for conv in sorted(spoken, key=lambda c: (c is None, c)):
        least.setdefault(spoken[conv], conv)
    expected = {conv: said for said, conv in least.items() if said not in begun}

    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that small tables are cut into runs too
    try:
        got = {}
        for row in chat.format_conversations(frame, turns_per_part=1000).orderBy("part").collect():
            got[row.conv_id] = got.get(row.conv_id, "") + row.text
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {conv: "".join(f"<|im_start|>{r or ''}\n{t}<|im_end|>\n" for r, t in said) for conv, said in expected.items()}
