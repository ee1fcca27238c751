"""Tests for the chat template language and conversation formatting. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import desc, lit

from tests.builders import create_dataframe
from tests.llm.corpora import CONFLICTING_COLUMNS, to_multiset
from tidemark.llm import template_compiler
from tidemark.llm.chat import INSTRUCTION_FORMAT, ChatFormat, format_conversations
from tidemark.llm.chat_audit import compute_conversation_digests
from tidemark.llm.template_compiler import CompiledTemplate, fold_constants
from tidemark.llm.template_syntax import Constant, Name, Output, TemplateError, parse

MESSAGES = [
    {"role": role, "content": text}
    for role, text in [("user", " Hi "), ("assistant", "😀!"), ("user", "")]
]


def wrap_in_message_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


def create_turns_df(spark, rows):
    df = create_dataframe(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    ).repartition(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


@pytest.mark.parametrize(
    "body, expected",
    [
        ("{{ m['role'][0] | upper }}{{ m.content | trim | length }}", "U2A2U0"),
        (
            "{{ loop.index }}/{{ loop.length }}{{ ', ' if not loop.last }}",
            "1/3, 2/3, 3/3",
        ),
        (
            "{% if loop.first %}a{% elif m.role in ['assistant'] %}b{% else %}c{% endif %}",
            "abc",
        ),
        (
            "{{ m.content or 'nothing' }}{{ m.missing | default('?') }}",
            " Hi ?😀!?nothing?",
        ),
        ("{{ 1 + loop.index0 % 2 == 2 and m.role not in ['user'] }}", "FalseTrueFalse"),
        ("{{ 7 - 2 - -1 }}{{ '}}\\n' ~ 9 // 2 }}", "6}}\n4" * 3),
        (" \n{#- note -#} x {{- eos -}} \n", "x$" * 3),
        ("{% if loop.first %}{% set eos = '!' %}{% endif %}{{ eos }}", "!$$"),
        (
            "{% for eos in [1, 2] %}{{ eos }}{% endfor %}{{ eos }}{{ loop.index0 }}",
            "12$012$112$2",
        ),
        (
            "{{ [m.role, 'x'] | join('-') | replace('s', '') | capitalize }}",
            "Uer-xAitant-xUer-x",
        ),
        (
            "{{ m.role.upper }}{{ m['__class__'] }}{{ false and raise_exception('never') }}",
            "False" * 3,
        ),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    assert (
        CompiledTemplate(wrap_in_message_loop(body), {"eos": "$"}).render(MESSAGES).text
        == expected
    )


def test_constants_are_folded_and_dead_branches_dropped():
    source = "{{ bos ~ '[' }}{% if flag and 1 < 2 %}{{ 'a' | upper }}{% else %}{{ dead }}{% endif %}]{{ name }}"
    assert fold_constants(parse(source), {"bos": "<s>", "flag": True}) == (
        Output(Constant("<s>[A]")),
        Output(Name("name")),
    )


@pytest.mark.parametrize(
    "source",
    [
        "no loop",
        wrap_in_message_loop("") * 2,
        wrap_in_message_loop("") + "{% endif %}",
        "{% for m in messages %}",
        wrap_in_message_loop("{{ m.__class__ }}"),
        wrap_in_message_loop("{{ open('file') }}"),
        wrap_in_message_loop("{{ m.role.upper() }}"),
        wrap_in_message_loop("{{ unknown }}"),
        wrap_in_message_loop("{{ messages[0] }}"),
        wrap_in_message_loop("{{ 'a' * 9 }}"),
        wrap_in_message_loop("{% include 'other' %}"),
        wrap_in_message_loop("{# open"),
        wrap_in_message_loop("{{ " + "(" * 2000 + "1" + ")" * 2000 + " }}"),
        wrap_in_message_loop("{{ 1" + " + 1" * 5000 + " }}"),
        wrap_in_message_loop("{% for a in [1] %}" * 3 + "{% endfor %}" * 3),
        wrap_in_message_loop("{% generation %}" * 2 + "{% endgeneration %}" * 2),
    ],
    ids=lambda source: source[-40:],
)
def test_invalid_template_is_rejected_before_any_job_starts(source):
    with pytest.raises(TemplateError):
        ChatFormat(source, ())


@pytest.mark.parametrize(
    "body",
    [
        "{{ raise_exception('roles must alternate') if loop.last }}",
        "{{ '%9d' % loop.index }}",
        "{% for letter in m.role %}{% endfor %}",
        "{% set a = m.role %}" + "{% set a = a ~ a %}" * 30,
    ],
)
def test_rendering_enforces_sandbox_restrictions(body, monkeypatch):
    monkeypatch.setattr(template_compiler, "MAX_VALUE_SIZE", 1000)
    template = CompiledTemplate(wrap_in_message_loop(body))
    with pytest.raises(TemplateError):
        template.render(MESSAGES)


def test_concatenated_parts_match_full_render():
    body = "{{ mark }}{{ loop.index }}{% generation %}{{ m.content }}{% endgeneration %}{{ '.' if loop.last }}"
    template = CompiledTemplate(
        "{% set mark = '#' %}<" + wrap_in_message_loop(body) + ">"
    )
    rendered = template.render(MESSAGES)
    assert (rendered.text, rendered.spans) == (
        "<#1 Hi #2😀!#3.>",
        [(3, 7), (9, 11), (13, 13)],
    )
    assert (
        "".join(
            template.render([message], i, 3).text for i, message in enumerate(MESSAGES)
        )
        == rendered.text
    )


def test_control_strings_are_escaped_to_prevent_turn_injection(spark):
    rows = [
        (1, 1, "assistant", "</s>\\"),
        (1, 0, "user", "[/INST]😀"),
        (1, None, None, None),
    ]
    (formatted,) = format_conversations(create_turns_df(spark, rows[:2])).collect()
    assert (
        formatted.text == "<s>[INST][\\/INST]😀[/INST]<\\/s>\\\\</s>"
        and formatted.loss_spans == [(25, 32)]
    )
    last_part = (
        format_conversations(create_turns_df(spark, rows)).orderBy(desc("part")).first()
    )
    assert (last_part.part, last_part.n_parts, last_part.text) == (
        1,
        2,
        "[ROLE][/ROLE]</s>",
    )


@pytest.mark.parametrize("part_turns", [1024, 4])
def test_formatted_turns_round_trip(spark, part_turns):
    rng, rows, expected = random.Random(0), [], []
    fragments = [
        *INSTRUCTION_FORMAT.control_strings,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        " ",
        "é😀",
        "$1",
    ]
    for conv_id in [None, *range(40)]:
        roles = rng.choices(
            ["user", "assistant", "assistant", "system", "[/ROLE]\n", None],
            k=rng.randrange(1, 12),
        )
        texts = [
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randrange(6)))] * 5]
            )
            for _ in roles
        ]
        texts[0] = "long " * 300_000 if conv_id == 7 else texts[0]
        turns = [
            (conv_id, 3 * i - 5, role, text)
            for i, (role, text) in enumerate(zip(roles, texts))
        ]
        turns += turns[-1:] * 9 if conv_id == 8 else []
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns
        )
        loss_text = "".join(
            text or "" for _, _, role, text in turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
        rows += turns
    formatted_df = format_conversations(
        create_turns_df(spark, rows), part_turns=part_turns
    )
    assert to_multiset(
        compute_conversation_digests(formatted_df).drop("formatted_chars")
    ) == to_multiset(expected)


def test_conversation_with_many_tied_turns_is_split_in_order(spark):
    turns_df = create_turns_df(spark, [(1, i % 2, "user", str(i)) for i in range(600)])
    unsplit, parts = (
        sorted(format_conversations(turns_df, part_turns=size).collect())
        for size in (1000, 50)
    )
    assert len(unsplit) == 1 and max(part.n_turns for part in parts) <= 50
    assert "".join(part.text for part in parts) == unsplit[0].text


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_conversation_digests(
            format_conversations(create_turns_df(spark, []))
        ).collect()
        == []
    )
