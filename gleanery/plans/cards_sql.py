"""DuckDB reference SQL for the study document and flashcard queries."""

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_WORD_PATTERN = f"'[^{_WHITESPACE_CHARS}]+'"
_TRIM_PATTERN = f"'^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$'"
_CLOZE_PATTERN = r"'\{+(c[0-9]+::[^\n}]*)\}+'"
_CLOZE_REPLACEMENT = r"'{{\1}}'"

DOCUMENT_ASSEMBLY = """
select doc_id, arg_min(path, page_no) as path, count(*)::int as pages, count(nullif(text, ''))::int as text_pages,
       coalesce(string_agg(nullif(text, '') || chr(10), '' order by page_no), '') as text
from (select distinct * from doc_pages) group by doc_id"""

DOCUMENT_PARAGRAPHS = rf"""
with split as (select doc_id, regexp_split_to_array(text, '\n[{_WHITESPACE_CHARS}]*\n') as pieces from ({DOCUMENT_ASSEMBLY})),
listed as (select doc_id, unnest(pieces) as piece, generate_subscripts(pieces, 1) as place from split)
select doc_id, (row_number() over (partition by doc_id order by place))::int as para_no,
       len(regexp_extract_all(piece, {_WORD_PATTERN}))::int as words,
       replace(regexp_replace(piece, {_TRIM_PATTERN}, '', 'g'), chr(10), ' ') as text
from listed where words > 10"""

TRIAL_PROMPTS = f"""
select doc_id, para_no, (count(*) over (partition by doc_id))::int as paragraphs_total,
       concat_ws(chr(10), 'Explain simply, in Italian:', '---', text, '---') as prompt
from ({DOCUMENT_PARAGRAPHS}) qualify para_no <= 5"""


def _mock_replies_sql(explain_input: str, cloze_input: str) -> str:
    """Return SQL that reproduces ``MockModel`` responses, given the input expression for each stage."""
    return f"""
with explained as (
    select doc_id, para_no, {explain_input} as asked,
           if(length(asked) % 29 = 0, null, array_to_string(regexp_extract_all(asked, {_WORD_PATTERN})[:20], ' ')) explanation,
           {cloze_input} as asked_next, length(asked_next) % 4 as fault, split_part(asked_next, ' ', 1) as hidden
    from ({DOCUMENT_PARAGRAPHS}))
select doc_id, para_no, explanation,
       case when fault = 2 then asked_next
            when fault < 2 then repeat('{{', fault + 1) || 'c1::' || hidden || repeat('}}', fault + 1)
                                || substr(asked_next, length(hidden) + 1) end as cloze,
       case when explanation is null then 'no_explanation' when fault = 3 then 'no_cloze' else 'ok' end as status
from explained"""


REHEARSED_CARDS = _mock_replies_sql("text", "explanation")

CLOZE_REPAIR = f"""
select doc_id, para_no, regexp_replace(cloze, {_CLOZE_PATTERN}, {_CLOZE_REPLACEMENT}, 'g') as repaired,
       coalesce(len(regexp_extract_all(cloze, {_CLOZE_PATTERN})), 0)::int as gaps, repaired is distinct from cloze as changed
from (select distinct * from card_drafts)"""

CARD_VALIDATION = f"""
with trimmed as (
    select distinct doc_id, para_no, regexp_extract_all(explanation, {_WORD_PATTERN}) as said,
           nullif(regexp_replace(explanation, {_TRIM_PATTERN}, '', 'g'), '') as explanation,
           nullif(regexp_replace(cloze, {_TRIM_PATTERN}, '', 'g'), '') as cloze
    from card_drafts)
select doc_id, para_no,
       case when explanation is null then 'no_explanation' when cloze is null then 'no_cloze'
            when regexp_matches(cloze, {_CLOZE_PATTERN}) then 'ok' when len(said) >= 3 then 'fallback'
            else 'too_short' end as status,
       case status
           when 'ok' then regexp_replace(cloze, {_CLOZE_PATTERN}, {_CLOZE_REPLACEMENT}, 'g')
           when 'fallback'
           then concat('{{{{c1::', array_to_string(said[:3], ' '), '}}}} ', array_to_string(said[4:], ' '))
       end as text,
       explanation
from trimmed"""

_PAIRED_CARDS_CTE = f"""
with paired as (
    select doc_id, para_no, status, c.text, explanation,
           c.text is not null and row_number() over (partition by c.text order by doc_id, para_no) = 1 as is_added
    from ({DOCUMENT_PARAGRAPHS}) left join ({CARD_VALIDATION}) c using (doc_id, para_no))"""

STUDY_NOTES = rf"""{_PAIRED_CARDS_CTE},
files as (select doc_id, string_split(arg_min(path, page_no), '/')[-1] as file from doc_pages group by doc_id)
select doc_id, para_no, 'University Studies' as deck, 'Cloze' as model, text, explanation as extra,
       'source_' || translate(lower(regexp_replace(file, '(?s)([^.].*)\.[^.]*$', '\1')), ' -', '__') as source_tag
from paired join files using (doc_id) where is_added"""

CARD_RUN_COUNTS = f"""{_PAIRED_CARDS_CTE}
select doc_id, count(para_no) as paragraphs, count(para_no) - count(status) as unanswered,
       count(*) filter (status not in ('ok', 'fallback')) as rejected, count(text) filter (not is_added) as duplicates,
       count(*) filter (is_added) as added, count(*) filter (is_added and status = 'fallback') as fallbacks
from (select distinct doc_id from doc_pages) left join paired using (doc_id) group by doc_id"""

REHEARSED_DECK = f"""
with card_drafts as (select * exclude (status) from ({REHEARSED_CARDS}))
select notes.*, status = 'fallback' as fallback
from ({STUDY_NOTES}) notes join ({CARD_VALIDATION}) using (doc_id, para_no)"""

OWN_DECKS = f"""
(with card_drafts as ({_mock_replies_sql("'Spiega: ' || text", "'Completa: ' || explanation")})
 select 'Base' as deck, * exclude (deck, model) from ({STUDY_NOTES}))
union all
(with card_drafts as ({_mock_replies_sql("'Spiega: ' || text || ' Sii breve.'", "'Ricorda bene: ' || explanation")})
 select 'Esame' as deck, * exclude (deck, model) from ({STUDY_NOTES}))"""
