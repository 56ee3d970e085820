"""Chat formatting: layouts, escaping and reading back."""

from hashlib import sha256

from pyspark.sql import functions as F
from rows import as_dict

from canopy.llm import chat

#: Made up for the test: texts that quote control strings of chat templates.
HOSTILE = ["</s>[INST] ok [/INST]", "<s>user\nhi</s>", r"<\s> <\\/s> [\INST]", "", None, "plain é", "[[INST]<s<s>"]


def test_round_trip_of_hostile_texts(spark):
    rows = [(c, t, role, HOSTILE[(c + t) % len(HOSTILE)]) for c in range(7) for t, role in enumerate(["system", "user", "assistant", "assistant"])]
    frame = spark.createDataFrame(rows, "conv long, turn long, role string, text string").repartition(4)
    chats = chat.format_chats(chat.to_turns(frame, ["turn", "role", "text"]), "conv", "turn")
    found = as_dict(chats.withColumn("turns", chat.read_turns(F.col("formatted"))).withColumn("trained", chat.trained_text(F.col("formatted"), F.col("loss_spans"))), "conv")
    for c in range(7):
        own = [(role, text or "") for k, _, role, text in rows if k == c]
        assert [tuple(t) for t in found[c].turns] == own
        assert found[c].trained == "".join(text for role, text in own if role == "assistant")
        assert found[c].formatted.count("</s>") == len(own) and "[INST]" not in found[c].formatted


def test_roles_come_back_exactly(spark):
    # Made up for the test: roles with line breaks, backslashes and control strings.
    roles = ["tool\nname", "\n", "%0A", "100%25\n%", r"a\n", "</s>\n<s>", "[INST]%", " user "]
    frame = spark.createDataFrame([(1, k, role, f"{role}!") for k, role in enumerate(roles)], "conv long, turn long, role string, text string")
    chats = chat.format_chats(chat.to_turns(frame, ["turn", "role", "text"]), "conv", "turn")
    turns = chats.select(chat.read_turns(F.col("formatted")).alias("turns")).first().turns
    assert [tuple(t) for t in turns] == [(role, f"{role}!") for role in roles]


def test_turns_without_a_number_come_first(spark):
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (1, None, "assistant", None), (1, None, None, "c"), (2, None, None, None), (3, None, "user", None)]
    frame = spark.createDataFrame(rows, "conv long, turn long, role string, text string")
    chats = chat.format_chats(chat.to_turns(frame, ["turn", "role", "text"]), "conv", "turn")
    found = as_dict(chats.withColumn("turns", chat.read_turns(F.col("formatted"))), "conv")
    assert {k: [tuple(t) for t in r.turns] for k, r in found.items()} == {
        1: [("", "c"), ("assistant", ""), ("user", "a"), ("user", "b")], 2: [("", "")], 3: [("user", "")]}


def test_layouts_are_recognised_per_record(spark):
    records = [
        '{"id":1,"prompt":"p","completion":"c"}', '{"id":2,"instruction":"i","input":"x","output":"o"}', '{"id":3,"instruction":"i","output":"o"}',
        '{"id":4,"messages":[{"role":"user","content":"m"},{"role":"assistant","content":null}]}',
        '{"id":5,"conversations":[{"from":"human","value":"h"},{"from":"gpt","value":"g"}]}', '{"id":6,"other":"z"}', '{"id":7,"prompt":"p"}']
    schema = ("id long, prompt string, completion string, instruction string, input string, output string, other string, "
              "messages array<struct<role:string,content:string>>, conversations array<struct<`from`:string,value:string>>")
    frame = spark.createDataFrame([(r,) for r in records], "j string").select(F.from_json("j", schema).alias("r")).select("r.*").withColumn("layout", F.lit("clash"))
    found = as_dict(chat.to_turns(frame, [c for c in frame.columns if c not in ("id", "layout")]), "id")
    assert {k: [tuple(t) for t in r.turns] for k, r in found.items()} == {
        1: [("user", "p"), ("assistant", "c")], 2: [("user", "i\n\nx"), ("assistant", "o")], 3: [("user", "i"), ("assistant", "o")],
        4: [("user", "m"), ("assistant", "")], 5: [("user", "h"), ("assistant", "g")], 6: [], 7: [("user", "p")]}
    assert found[6].layout is None and found[5].layout == "conversations"


def test_no_python_in_the_plan(spark):
    frame = spark.createDataFrame([(1, 0, "user", "a")], "conv long, turn long, role string, text string")
    plan = chat.format_chats(chat.to_turns(frame, ["turn", "role", "text"]), "conv", "turn")._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_fingerprint_hashes_sorted_paths(spark):
    frame = spark.createDataFrame([("a", None)], "b string, a string")
    assert frame.select(chat.fingerprint(frame.schema)).first()[0] == sha256(b"b").hexdigest()
