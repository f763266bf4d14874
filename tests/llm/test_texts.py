"""Line dedup, decontamination, chat windows and secrets on rows made up for the test."""

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickframe.llm.chat_windows import chat_windows, conversation_digests, escaped, unescaped
from tickframe.llm.decontamination import benchmark_leaks
from tickframe.llm.line_dedup import dedup_lines
from tickframe.llm.queries import tokenizer_path
from tickframe.llm.secret_scan import candidates, scan_secrets, train_filter


def within_one_word(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_lines_match_brute_force(spark):
    base = "the quick brown fox jumps over one lazy dog"
    texts = [
        f"{base}\nshort line\n\nshort line",
        f"{base} today\nshort LINE\nkept here",
        f"{base.replace('fox', 'cat')}\tx\nanother",
        base.replace("quick ", ""),
        "the quick brown fox jumps over one dog lazy",
        "unique " * 3000,
        None,
        "",
        " \n ",
    ]
    seen, expected = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = line.lower().split()
            again = words in seen or (len(words) >= 7 and any(min(len(words), len(s)) >= 8 and within_one_word(words, s) for s in seen))
            if not words or not again:
                kept.append(line)
            seen += [words] if words else []
        expected.append(None if text is None else "\n".join(kept))
    rows = dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == expected
    assert dedup_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_line_white_space_and_clashing_columns(spark):
    rows = [
        (1, "Same words here\n\t\r", "a", 7, "x"),
        (2, "same  words\there\r\n \t \nnew", "b", 8, "y"),
        (3, "  SAME\x0bwords \f here", "c", 9, "z"),
        (None, "same words here", "d", None, None),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, id string, gone long, removed_lines string")
    found = dedup_lines(documents).orderBy("id").collect()
    assert [(r["text"], r["removed_lines"]) for r in found] == [(rows[0][1], 0), (" \t \nnew", 1), ("", 1), (rows[3][1], 0)]
    assert [(r["doc_id"], r["gone"]) for r in found] == [(1, 7), (2, 8), (3, 9), (None, None)]


ITEM = "Yesterday the baker Ann sold 12 loaves to Bob for 30 dollars and then Ann walked 5 km home"


def test_leaks_verbatim_and_with_other_values(spark):
    documents = [
        (1, f"Before it. {ITEM} and after it."),
        (2, "So yesterday the baker Eve sold 99 loaves to Tom for 70 euros and then Eve walked 8 miles home"),
        # One name of the item stands for two here, so this is another question.
        (3, "So yesterday the baker Eve sold 99 loaves to Tom for 70 euros and then Tom walked 8 miles home"),
        (4, "Nothing of that kind happens in this clean text about bread and walking home at night"),
        (5, None),
        (6, ""),
    ]
    leaks = benchmark_leaks(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame([(7, ITEM), (8, None)], "item_id long, text string"))
    got = {r["doc_id"]: r["changed_slots"] for r in leaks.collect()}
    assert got[1] == 0 and got[2] > 0 and set(got) == {1, 2}


def test_longer_names_and_short_items(spark):
    renamed = ITEM.replace("Ann", "Mary Ann").replace("Bob", "Jim Bob Lee").replace("12", "12 000")
    table = " ".join(str(i) for i in range(3000))
    documents = [(1, f"It is so. {renamed} again."), (2, "He asked: why is water wet? Nobody knew"), (3, table), (3, table), (4, "why not")]
    items = [(7, ITEM), (8, "why is water wet?"), (9, "1 2 3 4 5 6 7 8"), (10, "why"), (7, ITEM)]
    documents = spark.createDataFrame([(*d, 0, "x") for d in documents], "doc_id long, text string, item_id int, template string")
    leaks = benchmark_leaks(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["cover"]) for r in leaks.collect()) == [(1, 7, 1.0), (2, 8, 1.0)]
    assert benchmark_leaks(documents.limit(0), leaks.select("item_id", "cover").withColumnRenamed("cover", "text").limit(0)).count() == 0


def test_short_items_are_found_wherever_they_stand(spark):
    item = "what colour is the old lighthouse"
    documents = spark.createDataFrame([(i, "so " * i + item + " then") for i in range(12)], "doc_id long, text string")
    leaks = benchmark_leaks(documents, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["cover"]) for r in leaks) == [(i, 1.0) for i in range(12)]


def test_chat_windows_keep_turns_targets_and_budget(spark):
    turns = [(1, 0, "system", "Be brief.")]
    turns += [(1, i, "user" if i % 2 else "assistant", f"turn {i} " + "word " * (i % 7 * 10)) for i in range(1, 40)]
    turns += [(2, 0, "assistant", "<|end|> \\ [INST] </s>\n"), (2, None, None, None), (2, 0, "assistant", "<|end|> \\ [INST] </s>\n")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows(frame, budget=300, history=60)
    rows = windows.where("conv_id = 1").orderBy("window_no").collect()
    assert len(rows) > 2 and all(r["tokens"] <= 300 and "Be brief." in r["formatted"] for r in rows)
    assert any(t["repeated"] and t["turn_no"] > 1 for r in rows for t in r["turns"])
    assert not any(t["repeated"] and t["target"] for r in rows for t in r["turns"])
    for r in conversation_digests(windows).collect():
        own = [t for t in turns if t[0] == r["conv_id"]]
        assert r["n_turns"] == len(own)
        assert r["loss_chars"] == sum(len(t[3]) for t in own if t[2] == "assistant")


def test_a_long_turn_leaves_other_questions_with_their_answers(spark):
    # A made-up chat: four short questions, one far beyond the budget, and one that nearly fills it.
    texts = [f"question {i // 2}" if i % 2 == 0 else f"answer {i // 2}" for i in range(14)]
    texts[8], texts[10] = "long words " * 400, "some words " * 150
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    rows = chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("window_no").collect()
    owners = {}
    for r in rows:
        held = [t["turn_no"] for t in r["turns"]]
        assert held == list(range(held[0], held[-1] + 1))
        assert r["tokens"] <= 1024 or 9 in held
        owners |= {t["turn_no"]: held for t in r["turns"] if t["target"]}
    assert len(rows) < 6 and sorted(owners) == list(range(2, 15, 2))
    assert all(answer - 1 in held for answer, held in owners.items())


def test_windows_keep_the_budget_in_every_script(spark):
    encode = Tokenizer.from_file(tokenizer_path()).encode
    words = ["これは作られた会話です", "это придуманный разговор", "ეს არის საუბარი", "an invented conversation", "Gesprächsverläufe übermäßig", "12345 +-*/ ==", "😀🎉"]
    turns = [(c, i, "assistant" if i % 2 else "user", f"{w} " * (5 + 7 * i % 11)) for c, w in enumerate(words) for i in range(40)]
    rows = chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r["conv_id"] for r in rows} == set(range(len(words)))
    assert all(len(encode(r["formatted"], add_special_tokens=False).ids) <= r["tokens"] <= 1024 for r in rows)


def test_no_conversations_give_no_windows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string, tokens string, own string")
    assert conversation_digests(chat_windows(empty)).count() == 0


def test_escaping_is_reversible(spark):
    texts = ["<|end|>", "\\<|end|>", "\\\\", "</s>[INST] ok [/INST]", "$1 \\n", "<", ""]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e"))
    for r in frame.withColumn("back", unescaped(F.col("e"))).collect():
        assert r["back"] == r["t"] and "<|" not in r["e"] and "[INST]" not in r["e"]


def test_secrets_and_harmless_strings(spark):
    # All credentials here are made up.
    key = "9f3c2b7a1d5e8f60429ab3c7d1e5f8a60b4c2d7e"
    secret = [(f'set token = "{key[i % 9:]}{i}" now', True) for i in range(60)]
    harmless = [(f"see commit {key[i % 9:]}{i} for it", False) for i in range(60)]
    model = train_filter(spark.createDataFrame(secret + harmless, "text string, is_secret boolean"), trees=10)
    text = f'é first token = "{key}" and commit {key} end'
    found = scan_secrets(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string"), model).collect()
    assert [(r["doc_id"], r["begin"], r["length"]) for r in found] == [(1, text.index(key), len(key))]
    assert key not in found[0]["masked"]
    places = candidates(spark.createDataFrame([(1, text)], "doc_id long, text string"), "doc_id").collect()
    assert [text[r["begin"] :].startswith(r["candidate"]) for r in places] == [True, True]
