"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each constant is a complete query over the input tables registered as views
under their own names (``search_posts``, ``live_posts``, ``pair_lines``,
``text_queries``, ``tracked_terms``, ``lineitem``, ``events``).  Tests run
the jobs on Spark and these queries on DuckDB and compare the rows.  The
constants are assembled from shared fragments so that every query states
the same cleaning, sampling and scoring rules.
"""

from __future__ import annotations

# Unicode white space (archive profile) and ASCII white space (live profile).
_UWS = r"[\t-\r\x1c-\x20\x85\p{Z}]+"
_AWS = r"[ \t\n\x0B\f\r]+"


def _clean(x: str) -> str:
    return f"lower(regexp_replace({x}, '[^A-Za-z0-9_]', '', 'g'))"


def _suffix(x: str) -> str:
    return f"regexp_extract({x}, '[^:]*$', 0)"


FLAT_POSTS = f"""
flat as (
  select page_id, slot, fetched_at,
    coalesce(message is not null and message.id is not null and message.body is not null
      and message.actor is not null and message.entities is not null
      and message.entities.hashtags is not null and message.entities.user_mentions is not null
      and {_suffix('message.id')} <> '', false) as valid,
    {_suffix('message.id')} as post_id,
    message.body as body,
    message.actor.location.displayName as location,
    list_transform(message.entities.hashtags, lambda h: h.text) as hashtags,
    list_transform(message.entities.user_mentions, lambda m: m.id) as mentions,
    {_suffix('message.actor.id')} as poster_id
  from search_posts)"""

POSTS = FLAT_POSTS + """,
posts as (
  select * exclude (rn) from (
    select *, row_number() over (partition by post_id order by fetched_at, page_id, slot) as rn
    from flat where valid) where rn = 1)"""


def pairs_fragment(row_col: str = "post_id", source: str = "posts", modalities=("location", "word", "hashtag", "mention")) -> str:
    """``pairs(modality, row_id, item)`` of a posts CTE, by the extraction rules."""
    parts = {
        "location": f"""select 'location' as modality, {row_col} as row_id,
      coalesce(nullif({_clean('location')}, ''), 'None') as item from {source}""",
        "word": f"""select 'word' as modality, row_id, item from (
      select {row_col} as row_id,
        unnest(list_transform(regexp_split_to_array(body, '{_UWS}'), lambda x: {_clean('x')})) as item
      from {source}) where item <> '' and item not like '%http%'""",
        "hashtag": f"""select 'hashtag' as modality, row_id, unnest(case when len(hs) > 0 then hs else ['None'] end) as item from (
      select {row_col} as row_id,
        list_filter(list_transform(coalesce(hashtags, []::varchar[]), lambda x: {_clean('x')}), lambda x: x is not null and x <> '') as hs
      from {source})""",
        "mention": f"""select 'mention' as modality, row_id, unnest(case when len(ms) > 0 then ms else ['None'] end) as item from (
      select {row_col} as row_id, list_filter(coalesce(mentions, []::varchar[]), lambda x: x is not null) as ms
      from {source})""",
    }
    return "pairs as (\n  " + "\n  union all\n  ".join(parts[m] for m in modalities) + ")"


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


def _cell(k: str, r: str, c: str) -> str:
    return f"(case when {k} > 0 then {k} * ln(({k} * n_) / (({r}) * ({c}))) else 0.0 end)"


def cco_fragment(
    primary: str = "hashtag",
    modalities=("hashtag", "word", "mention"),
    cap: int = 500,
    seed: int = 1234,
    keep_sentinel_in=(),
) -> str:
    """CTEs matrix, n, trainable, sampled, marg, counts, scored over a ``pairs`` CTE."""
    keep = f" or modality in {_in(keep_sentinel_in)}" if keep_sentinel_in else ""
    llr = (
        "2.0 * (((" + _cell("d11", "d11 + d12", "d11 + d21") + " + " + _cell("d12", "d11 + d12", "d12 + d22")
        + ") + " + _cell("d21", "d21 + d22", "d11 + d21") + ") + " + _cell("d22", "d21 + d22", "d12 + d22") + ")"
    )
    return f"""
matrix as (select distinct modality, row_id, item from pairs),
n as (select count(distinct row_id) as n from matrix),
trainable as (select * from matrix where modality in {_in(modalities)} and (item <> 'None'{keep})),
rl as (select modality, row_id, count(*) as n_items from trainable group by all),
im as (select modality, item, count(*) as n_rows from trainable group by all),
sampled as (
  select t.modality, t.row_id, t.item from trainable t
  join rl on rl.modality = t.modality and rl.row_id = t.row_id
  join im on im.modality = t.modality and im.item = t.item
  where greatest(n_items, n_rows) <= {cap}
     or ('0x' || substr(md5('{seed}|' || t.modality || '|' || t.row_id || '|' || t.item), 1, 8))::bigint::hugeint
        * greatest(n_items, n_rows) < {cap}::hugeint * 4294967296),
marg as (select modality, item, count(*) as c from sampled group by all),
counts as (
  select f.modality, t.item as target, f.item as feature, count(*) as k11
  from sampled t join sampled f on t.row_id = f.row_id
  where t.modality = '{primary}' and not (f.modality = '{primary}' and f.item = t.item)
  group by all),
cells as (
  select c.modality, c.target, c.feature, c.k11, a.c - c.k11 as k12, b.c - c.k11 as k21,
         n.n - a.c - b.c + c.k11 as k22
  from counts c
  join marg a on a.modality = '{primary}' and a.item = c.target
  join marg b on b.modality = c.modality and b.item = c.feature
  cross join n),
scored as (
  select modality, target, feature, k11, k12, k21, k22,
    cast(floor(greatest({llr}, 0.0) * 1e6 + 0.5) as bigint) as llr_micro
  from (select *, k11::double as d11, k12::double as d12, k21::double as d21, k22::double as d22,
               ((k11::double + k12::double) + k21::double) + k22::double as n_ from cells))"""


def top_fragment(k: int = 100) -> str:
    return f"""
indicators as (
  select modality, target, feature, k11, llr_micro, rank from (
    select *, cast(row_number() over (partition by modality, target order by llr_micro desc, feature) as integer) as rank
    from scored where llr_micro > 0) where rank <= {k})"""


INDICATOR_COLUMNS = "select modality, target, feature, k11, llr_micro, rank from indicators"


def recommend_fragment(primary: str = "hashtag", modalities=("hashtag", "word", "mention"), k: int = 4) -> str:
    """Scores of each matrix row against ``indicators``, own primary items excluded."""
    return f""",
features as (select distinct row_id as query_id, modality, item as feature from matrix
             where modality in {_in(modalities)} and item <> 'None'),
scores as (
  select f.query_id, m.target, sum(m.llr_micro)::bigint as score_micro
  from features f join indicators m on m.modality = f.modality and m.feature = f.feature
  group by all),
kept as (
  select * from scores s where not exists (
    select 1 from features u where u.query_id = s.query_id and u.modality = '{primary}' and u.feature = s.target)),
ranked as (
  select query_id, cast(row_number() over (partition by query_id order by score_micro desc, target) as integer) as rank,
         target, score_micro from kept)
select query_id, rank, target, score_micro from ranked where rank <= {k}"""


def _with(*fragments: str) -> str:
    return "with " + ",\n".join(f.strip() for f in fragments) + "\n"


ARCHIVE_PAIRS = _with(POSTS, pairs_fragment())
ARCHIVE_MODEL = _with(POSTS, pairs_fragment(), cco_fragment(), top_fragment())

PARSE_ARCHIVE_POSTS_SQL = _with(FLAT_POSTS) + (
    "select page_id, slot, post_id, body, location, hashtags, mentions from flat where valid"
)
SPLIT_ARCHIVE_REJECTS_SQL = _with(FLAT_POSTS) + (
    "select distinct page_id, slot, 'missing_field' as reason from flat where not valid"
)
DEDUPE_ARCHIVE_POSTS_SQL = _with(FLAT_POSTS) + """
select post_id, arg_min(page_id, (fetched_at, page_id, slot)) as page_id,
       arg_min(slot, (fetched_at, page_id, slot)) as slot, min(fetched_at) as fetched_at, count(*) as n_copies
from flat where valid group by post_id"""
READ_SEARCH_PAGES_SQL = """
select p.page_id, p.slot, p.fetched_at, g.track_term, g.next_href is not null as has_next, p.message.id as message_id
from search_posts p join search_pages g on g.page_id = p.page_id"""
LIMIT_POSTS_SQL = _with(POSTS) + (
    "select post_id, body, location, hashtags, mentions from posts order by post_id limit 50000"
)
TRACK_TERMS_ARCHIVE_SQL = _with(
    POSTS,
    f"""terms as (select distinct lower(regexp_replace(term, '^{_UWS}|{_UWS}$', '', 'g')) as term
              from tracked_terms where active)""",
    f"""toks as (select post_id, unnest(list_transform(regexp_split_to_array(body, '{_UWS}'), lambda x: {_clean('x')})) as tok
             from posts)""",
) + """
select post_id, list_sort(list_distinct(list(tok))) as matched_terms
from toks join terms on terms.term = toks.tok and terms.term <> '' group by post_id"""
COLLECTION_PROGRESS_SQL = _with(
    FLAT_POSTS,
    """firsts as (
  select post_id, arg_min(f.page_id, (g.requested_at, f.page_id)) as page_id
  from flat f join search_pages g on g.page_id = f.page_id where valid group by post_id)""",
    "new as (select page_id, count(*) as n_new from firsts group by page_id)",
    "rows_ as (select page_id, count(distinct slot) as n_rows from search_posts group by page_id)",
    """per_page as (
  select g.page_id, g.requested_at, g.next_href is not null as has_next,
         coalesce(r.n_rows, 0)::bigint as n_rows, coalesce(n.n_new, 0)::bigint as n_new
  from search_pages g left join rows_ r on r.page_id = g.page_id left join new n on n.page_id = g.page_id)""",
) + """
select page_id, n_rows, n_new, cum_new, cum_new >= 50000 as reached_cap, has_next from (
  select *, (sum(n_new) over (order by requested_at, page_id rows between unbounded preceding and current row))::bigint as cum_new
  from per_page)"""

LOCATION_PAIRS_SQL = ARCHIVE_PAIRS + "select row_id, item from pairs where modality = 'location'"
WORD_PAIRS_SQL = ARCHIVE_PAIRS + "select row_id, item from pairs where modality = 'word'"
HASHTAG_PAIRS_SQL = ARCHIVE_PAIRS + "select row_id, item from pairs where modality = 'hashtag'"
MENTION_PAIRS_SQL = ARCHIVE_PAIRS + "select row_id, item from pairs where modality = 'mention'"
EXTRACT_ARCHIVE_PAIRS_SQL = ARCHIVE_PAIRS + "select modality, row_id, item from pairs"
INTERACTION_MATRIX_SQL = ARCHIVE_PAIRS + "select distinct modality, row_id, item from pairs"
UNIVERSE_SIZE_SQL = ARCHIVE_PAIRS + "select count(distinct row_id) as n_rows from pairs"
ITEM_MARGINALS_SQL = ARCHIVE_PAIRS + (
    "select modality, item, count(distinct row_id) as n_rows from pairs where item <> 'None' group by all"
)
ROW_LENGTHS_SQL = ARCHIVE_PAIRS + (
    "select modality, row_id, count(distinct item) as n_items from pairs where item <> 'None' group by all"
)


def model_until_sql(week: str, cap: int = 500) -> str:
    """Indicators of the posts fetched in the week from this Monday or earlier."""
    upto = f"upto as (select * from posts where cast(date_trunc('week', fetched_at) as date) <= date '{week}')"
    return _with(POSTS, upto, pairs_fragment(source="upto"), cco_fragment(cap=cap), top_fragment()) + INDICATOR_COLUMNS


_ARCHIVE_CCO = _with(POSTS, pairs_fragment(), cco_fragment())
DOWNSAMPLE_INTERACTIONS_SQL = _ARCHIVE_CCO + "select modality, row_id, item from sampled"
COOCCURRENCE_SQL = _ARCHIVE_CCO + "select target, feature, k11 from counts where modality = 'hashtag'"
CROSS_OCCURRENCE_SQL = _ARCHIVE_CCO + "select modality, target, feature, k11 from counts where modality <> 'hashtag'"
LLR_SCORES_SQL = _ARCHIVE_CCO + "select modality, target, feature, k11, k12, k21, k22, llr_micro from scored"
TOP_INDICATORS_SQL = _with(POSTS, pairs_fragment(), cco_fragment(), top_fragment(10)) + INDICATOR_COLUMNS
TRAIN_FROM_ARCHIVE_SQL = ARCHIVE_MODEL + INDICATOR_COLUMNS
_FOUR = ("hashtag", "word", "mention", "location")
TRAIN_WITH_LOCATION_SQL = _with(POSTS, pairs_fragment(), cco_fragment(modalities=_FOUR), top_fragment()) + INDICATOR_COLUMNS
TRAIN_KEEP_SENTINEL_SQL = (
    _with(POSTS, pairs_fragment(), cco_fragment(keep_sentinel_in=("hashtag", "mention")), top_fragment())
    + INDICATOR_COLUMNS
)
TRAIN_PER_POSTER_SQL = (
    _with(POSTS, pairs_fragment("poster_id", modalities=("word", "hashtag", "mention")), cco_fragment(), top_fragment())
    + INDICATOR_COLUMNS
)
RECOMMEND_ARCHIVE_POSTS_SQL = ARCHIVE_MODEL + recommend_fragment()
RECOMMEND_WITH_LOCATION_SQL = _with(
    POSTS, pairs_fragment(), cco_fragment(modalities=_FOUR), top_fragment()
) + recommend_fragment(modalities=_FOUR)
MODEL_METADATA_SQL = ARCHIVE_PAIRS + """
select 'hashtag' as primary_modality, ['hashtag', 'word', 'mention'] as modalities,
       count(distinct row_id) as n_rows, 500 as max_interactions, 100 as max_indicators,
       1234::bigint as seed, 'archive' as text_profile
from pairs"""
_VOCAB = """
vocab as (
  select modality, item, (row_number() over (partition by modality order by item) - 1)::bigint as item_index
  from (select distinct modality, item from matrix
        where modality in ('hashtag', 'word', 'mention') and item <> 'None'))"""
BUILD_VOCABULARY_SQL = _with(POSTS, pairs_fragment(), "matrix as (select distinct modality, row_id, item from pairs)", _VOCAB) + (
    "select modality, item, item_index from vocab"
)
INDEXED_INDICATORS_SQL = _with(POSTS, pairs_fragment(), cco_fragment(), top_fragment(), _VOCAB) + """
select i.modality, t.item_index as target_index, f.item_index as feature_index, i.llr_micro
from indicators i join vocab t on t.modality = 'hashtag' and t.item = i.target
join vocab f on f.modality = i.modality and f.item = i.feature"""
DECODE_ITEMS_SQL = ARCHIVE_MODEL + "select modality, target, feature, llr_micro from indicators"
MODEL_SAVE_LOAD_SQL = TRAIN_FROM_ARCHIVE_SQL

_TEXT_WORDS = """
features as (select distinct query_id, 'word' as modality, w as feature
             from (select query_id, unnest(string_split(lower(query_text), ' ')) as w
                   from text_queries where query_text is not null))"""
RECOMMEND_QUERY_TEXTS_SQL = _with(POSTS, pairs_fragment(), cco_fragment(), top_fragment(), _TEXT_WORDS) + """,
scores as (
  select f.query_id, m.target, sum(m.llr_micro)::bigint as score_micro
  from features f join indicators m on m.modality = 'word' and m.feature = f.feature
  where not exists (select 1 from features u where u.query_id = f.query_id and u.feature = m.target)
  group by all)
select query_id, rank, target, score_micro from (
  select query_id, cast(row_number() over (partition by query_id order by score_micro desc, target) as integer) as rank,
         target, score_micro from scores) where rank <= 10"""

# --- pair files ---------------------------------------------------------------

_PAIR_LINES = """
parsed as (
  select file_name, f[1] as row_id, f[2] as item from (
    select file_name, string_split(regexp_replace(line, ',+$', ''), ',') as f from pair_lines)
  where len(f) = 2),
pairs as (
  select case file_name when 'location.csv' then 'location' when 'word.csv' then 'word'
                        when 'hashtag.csv' then 'hashtag' when 'mention.csv' then 'mention' end as modality,
         row_id, item
  from parsed where file_name in ('location.csv', 'word.csv', 'hashtag.csv', 'mention.csv'))"""
PARSE_PAIR_LINES_SQL = _with(_PAIR_LINES) + "select file_name, row_id, item from parsed"
READ_PAIR_FILES_SQL = _with(_PAIR_LINES) + "select modality, row_id, item from pairs"
DOWNSAMPLE_CAP_20_SQL = _with(_PAIR_LINES, cco_fragment(cap=20)) + "select modality, row_id, item from sampled"
TRAIN_FROM_PAIR_FILES_SQL = _with(_PAIR_LINES, cco_fragment(), top_fragment()) + INDICATOR_COLUMNS
RECOMMEND_PAIR_FILE_ROWS_SQL = _with(_PAIR_LINES, cco_fragment(), top_fragment()) + recommend_fragment()
WRITE_PAIR_FILES_SQL = EXTRACT_ARCHIVE_PAIRS_SQL

# --- order baskets and event logs ------------------------------------------------

_BASKETS = """
pairs as (
  select 'part' as modality, l_orderkey::varchar as row_id, l_partkey::varchar as item from lineitem
  where l_orderkey is not null and l_partkey is not null
  union all
  select 'supplier', l_orderkey::varchar, l_suppkey::varchar from lineitem
  where l_orderkey is not null and l_suppkey is not null)"""
_BASKET_CCO = cco_fragment(primary="part", modalities=("part", "supplier"))
BASKET_INDICATORS_SQL = _with(_BASKETS, _BASKET_CCO, top_fragment()) + INDICATOR_COLUMNS
BASKET_RECOMMENDATIONS_SQL = _with(_BASKETS, _BASKET_CCO, top_fragment()) + recommend_fragment(
    primary="part", modalities=("part", "supplier")
)
_EVENT_TYPES = ("purchase", "view", "click", "signup", "error")
_EVENTS = f"""
pairs as (
  select event_type as modality, user_id::varchar as row_id, item from (
    select event_type, user_id, try(json_extract(props, '$.k')) as k,
           case when json_type(k) = 'VARCHAR' then k->>'$' else k::varchar end as item
    from events where user_id is not null and event_type in {_in(_EVENT_TYPES)} and try(json_valid(props)))
  where k is not null and item is not null)"""
_EVENT_CCO = cco_fragment(primary="purchase", modalities=_EVENT_TYPES)
BEHAVIOUR_INDICATORS_SQL = _with(_EVENTS, _EVENT_CCO, top_fragment()) + INDICATOR_COLUMNS
BEHAVIOUR_RECOMMENDATIONS_SQL = _with(_EVENTS, _EVENT_CCO, top_fragment()) + recommend_fragment(
    primary="purchase", modalities=_EVENT_TYPES
)

# --- live feed --------------------------------------------------------------------

LIVE_CLASSIFIED = """
classified as (
  select stream_seq, payload,
    case when not coalesce(try(json_valid(payload)), false) then 'malformed_json'
         when coalesce(json_type(payload, '$.text') = 'VARCHAR' and json_type(payload, '$.entities') = 'OBJECT'
              and json_type(payload, '$.entities.hashtags') = 'ARRAY'
              and json_type(payload, '$.entities.user_mentions') = 'ARRAY', false) then null
         else 'missing_field' end as reason
  from live_posts),
parsed as (
  select stream_seq, payload as raw,
    case when json_type(payload, '$.id_str') = 'VARCHAR' then payload->>'$.id_str' else sha256(payload) end as query_id,
    payload->>'$.text' as body,
    list_transform(json_extract(payload, '$.entities.hashtags[*]'), lambda h: coalesce(h->>'$.text', '')) as hashtags,
    list_transform(json_extract(payload, '$.entities.user_mentions[*]'), lambda m: coalesce(m->>'$.id_str', '')) as mentions
  from classified where reason is null),
lposts as (
  select * exclude (rn) from (
    select *, row_number() over (partition by query_id order by stream_seq) as rn from parsed) where rn = 1)"""
SPLIT_LIVE_REJECTS_SQL = _with(LIVE_CLASSIFIED) + (
    "select stream_seq, reason, payload as raw from classified where reason is not null"
)
PARSE_LIVE_POSTS_SQL = _with(LIVE_CLASSIFIED) + (
    "select stream_seq, query_id, body, hashtags, mentions, raw from parsed"
)
_LIVE_FEATURES = f"""
live_words as (
  select query_id, case when s = '' and body <> '' then []::varchar[] else regexp_split_to_array(s, '{_AWS}') end as toks
  from (select query_id, body, regexp_replace(body, '{_AWS}$', '') as s from lposts)),
lfeatures as (
  select distinct query_id, 'word' as modality, lower(regexp_replace(t, '[^A-Za-z0-9]', '', 'g')) as feature
  from (select query_id, unnest(toks) as t from live_words)
  union
  select distinct query_id, 'hashtag', lower(h) from (select query_id, unnest(hashtags) as h from lposts)
  union
  select distinct query_id, 'mention', m from (select query_id, unnest(mentions) as m from lposts))"""
_LIVE_FEATURES_ARCHIVE = f"""
lfeatures as (
  select distinct query_id, 'word' as modality, t as feature from (
    select query_id, unnest(list_transform(regexp_split_to_array(body, '{_UWS}'), lambda x: {_clean('x')})) as t from lposts)
  where t <> '' and t not like '%http%'
  union
  select distinct query_id, 'hashtag', t from (
    select query_id, {_clean('unnest(hashtags)')} as t from lposts) where t <> ''
  union
  select distinct query_id, 'mention', m from (select query_id, unnest(mentions) as m from lposts) where m <> '')"""
_LIVE_WORDS_IN_ORDER = f"""
words_in_order as (
  select query_id, array_to_string(list_transform(
           case when s = '' then []::varchar[] else regexp_split_to_array(s, '{_AWS}') end,
           lambda t: lower(regexp_replace(t, '[^A-Za-z0-9]', '', 'g'))), ' ') as text
  from (select query_id, regexp_replace(body, '{_AWS}$', '') as s from lposts))"""
LIVE_FEATURES_SQL = _with(LIVE_CLASSIFIED, _LIVE_FEATURES) + "select query_id, modality, feature from lfeatures"
LIVE_FEATURES_ARCHIVE_PROFILE_SQL = _with(LIVE_CLASSIFIED, _LIVE_FEATURES_ARCHIVE) + (
    "select query_id, modality, feature from lfeatures"
)
EXTRACT_LIVE_INTERACTIONS_SQL = _with(
    LIVE_CLASSIFIED,
    pairs_fragment("query_id", "(select query_id, body, hashtags, list_filter(mentions, lambda x: x <> '') as mentions from lposts)",
                   ("word", "hashtag", "mention")),
) + "select modality, row_id, item from pairs"


_LIVE_TRACKED = f"""
terms as (select distinct lower(regexp_replace(term, '^{_UWS}|{_UWS}$', '', 'g')) as term
          from tracked_terms where active),
ltoks as (select query_id, unnest(list_transform(regexp_split_to_array(body, '{_UWS}'), lambda x: {_clean('x')})) as tok
          from lposts),
tracked as (select query_id, list_sort(list_distinct(list(tok))) as matched_terms
            from ltoks join terms on terms.term = ltoks.tok and terms.term <> '' group by query_id)"""


def _live_recommend(features: str, exclude: bool = True, tracked_only: bool = False) -> str:
    excl = """where not exists (select 1 from lfeatures u
                    where u.query_id = s.query_id and u.modality = 'hashtag' and u.feature = s.target)""" if exclude else ""
    if tracked_only:
        excl += (" and " if excl else "where ") + "s.query_id in (select query_id from tracked)"
    extra = (_LIVE_TRACKED,) if tracked_only else ()
    return _with(POSTS, pairs_fragment(), cco_fragment(), top_fragment(), LIVE_CLASSIFIED, features, *extra) + f""",
scores as (
  select f.query_id, m.target, sum(m.llr_micro)::bigint as score_micro
  from lfeatures f join indicators m on m.modality = f.modality and m.feature = f.feature group by all)
select query_id, rank, target, score_micro from (
  select query_id, cast(row_number() over (partition by query_id order by score_micro desc, target) as integer) as rank,
         target, score_micro from scores s {excl}) where rank <= 4"""


RECOMMEND_LIVE_POSTS_SQL = _live_recommend(_LIVE_FEATURES)
RECOMMEND_LIVE_STREAM_SQL = _live_recommend(_LIVE_FEATURES, tracked_only=True)


def model_refresh_sql(week: str) -> str:
    """Suggestions for the posts of one week of the feed, from the model trained on everything before it."""
    live = pairs_fragment(
        "query_id",
        "(select query_id, body, hashtags, list_filter(mentions, lambda x: x <> '') as mentions "
        f"from lposts join feed_weeks using (stream_seq) where week < date '{week}')",
        ("word", "hashtag", "mention"),
    )
    return _with(
        POSTS,
        LIVE_CLASSIFIED,
        """feed_weeks as (
  select stream_seq, cast(max(date_trunc('week', received_at)) over (order by stream_seq) as date) as week from live_posts)""",
        pairs_fragment().replace("pairs as", "archive_pairs as", 1),
        live.replace("pairs as", "feed_pairs as", 1),
        "pairs as (select * from archive_pairs union all select * from feed_pairs)",
        cco_fragment(),
        top_fragment(),
        _LIVE_FEATURES,
        _LIVE_TRACKED,
    ) + f""",
scores as (
  select f.query_id, m.target, sum(m.llr_micro)::bigint as score_micro
  from lfeatures f join indicators m on m.modality = f.modality and m.feature = f.feature
  where f.query_id in (select query_id from tracked)
    and f.query_id in (select query_id from lposts join feed_weeks using (stream_seq) where week = date '{week}')
  group by all)
select query_id, rank, target, score_micro, date '{week}' as model_week from (
  select query_id, cast(row_number() over (partition by query_id order by score_micro desc, target) as integer) as rank,
         target, score_micro
  from scores s where not exists (
    select 1 from lfeatures u where u.query_id = s.query_id and u.modality = 'hashtag' and u.feature = s.target))
where rank <= 4"""


WIDEN_TRACKING_STREAM_SQL = _with(
    POSTS, pairs_fragment(), cco_fragment(), LIVE_CLASSIFIED, _LIVE_TRACKED,
    """topics as (
  select term as token, term as topic from terms where term <> ''
  union all
  select feature, target from (
    select *, row_number() over (partition by target order by llr_micro desc, feature) as place
    from scored where modality = 'hashtag' and k11::hugeint * k22 > k12::hugeint * k21)
  where place <= 10 and target in (select term from terms))""",
) + """
select query_id, topic, bool_or(tok = topic) as direct, list_sort(list_distinct(list(tok))) as matched
from ltoks join topics on topics.token = ltoks.tok group by query_id, topic"""

_RISE = (
    "2.0 * (((" + _cell("a", "a + b", "a + c") + " + " + _cell("b", "a + b", "b + d")
    + ") + " + _cell("c", "c + d", "a + c") + ") + " + _cell("d", "c + d", "b + d") + ")"
)
TRENDING_HASHTAGS_STREAM_SQL = _with(
    LIVE_CLASSIFIED,
    f"""dated as (
  select p.query_id,
    case when json_type(raw, '$.timestamp_ms') = 'VARCHAR' and regexp_full_match(raw->>'$.timestamp_ms', '[0-9]{{13}}')
         then make_timestamp(try_cast(raw->>'$.timestamp_ms' as bigint) * 1000)::date
         else l.received_at::timestamp::date end as day,
    list_distinct(list_filter(list_transform(p.hashtags, lambda x: {_clean('x')}), lambda x: x <> '')) as tags
  from lposts p join live_posts l on l.stream_seq = p.stream_seq)""",
    "days as (select day, count(*) as n from dated group by day)",
    "tagged as (select day, tag, count(*) as n from (select day, unnest(tags) as tag from dated) group by all)",
    """cells as (
  select t.day, t.tag, t.n as k11, d.n - t.n as k12,
    coalesce((select sum(n) from tagged u where u.tag = t.tag and u.day between t.day - 7 and t.day - 1), 0)::bigint as k21,
    coalesce((select sum(n) from days e where e.day between t.day - 7 and t.day - 1), 0)::bigint as week
  from tagged t join days d on d.day = t.day)""",
    f"""rising as (
  select day, tag, k11, k21, cast(floor(greatest({_RISE}, 0.0) * 1e6 + 0.5) as bigint) as llr_micro
  from (select *, k11::double as a, k12::double as b, k21::double as c, (week - k21)::double as d,
               ((k11::double + k12::double) + k21::double) + (week - k21)::double as n_
        from cells where k11 * (week - k21) > k12 * k21))""",
) + """
select day, rank, tag as hashtag, k11 as n_posts, k21 as n_before, llr_micro from (
  select *, cast(row_number() over (partition by day order by llr_micro desc, tag) as integer) as rank from rising)
where rank <= 10"""
READ_POST_STREAM_SQL = "select stream_seq, received_at, payload from live_posts"
TRACK_TERMS_STREAM_SQL = _with(LIVE_CLASSIFIED, _LIVE_TRACKED) + "select query_id, matched_terms from tracked"
ENRICH_STREAM_SQL = _with(LIVE_CLASSIFIED, _LIVE_FEATURES, _LIVE_TRACKED) + (
    "select query_id, modality, feature from lfeatures where query_id in (select query_id from tracked)"
)
RECOMMEND_KEEP_USED_SQL = _live_recommend(_LIVE_FEATURES, exclude=False)
RECOMMEND_LIVE_ARCHIVE_PROFILE_SQL = _live_recommend(_LIVE_FEATURES_ARCHIVE)
_LIVE_MODEL = _with(POSTS, pairs_fragment(), cco_fragment(), top_fragment(), LIVE_CLASSIFIED, _LIVE_FEATURES)
SCORE_MODALITY_SQL = _LIVE_MODEL + """
select f.query_id, f.modality, m.target, sum(m.llr_micro)::bigint as score_micro
from lfeatures f join indicators m on m.modality = f.modality and m.feature = f.feature group by all"""
COMBINE_SCORES_SQL = _LIVE_MODEL + """
select f.query_id, m.target, sum(m.llr_micro)::bigint as score_micro
from lfeatures f join indicators m on m.modality = f.modality and m.feature = f.feature group by all"""
EXCLUDE_USED_SQL = _LIVE_MODEL + """
select * from (
  select f.query_id, m.target, sum(m.llr_micro)::bigint as score_micro
  from lfeatures f join indicators m on m.modality = f.modality and m.feature = f.feature group by all) s
where not exists (select 1 from lfeatures u where u.query_id = s.query_id and u.modality = 'hashtag' and u.feature = s.target)"""
_LIVE_VOCAB = _with(POSTS, pairs_fragment(), "matrix as (select distinct modality, row_id, item from pairs)", _VOCAB,
                    LIVE_CLASSIFIED, _LIVE_FEATURES)
ENCODE_FEATURES_SQL = _LIVE_VOCAB + """
select f.query_id, f.modality, f.feature, v.item_index
from lfeatures f join vocab v on v.modality = f.modality and v.item = f.feature"""
KNOWN_WORDS_SQL = _LIVE_VOCAB + """
select p.query_id, coalesce(k.known_words, '') as known_words from lposts p left join (
  select query_id, array_to_string(list_sort(list(feature)), ' ') as known_words
  from lfeatures f where modality = 'word'
    and exists (select 1 from vocab v where v.modality = 'word' and v.item = f.feature)
  group by query_id) k on k.query_id = p.query_id"""


RENDER_REPORTS_SQL = _with(
    POSTS, pairs_fragment(), cco_fragment(), top_fragment(), _VOCAB, LIVE_CLASSIFIED, _LIVE_FEATURES, _LIVE_WORDS_IN_ORDER
) + """,
scores as (
  select f.query_id, m.target, sum(m.llr_micro)::bigint as score_micro
  from lfeatures f join indicators m on m.modality = f.modality and m.feature = f.feature group by all),
recs as (
  select query_id, rank, target, score_micro from (
    select query_id, row_number() over (partition by query_id order by score_micro desc, target) as rank,
           target, score_micro from scores s
    where not exists (select 1 from lfeatures u
                      where u.query_id = s.query_id and u.modality = 'hashtag' and u.feature = s.target))
  where rank <= 4),
lines as (
  select query_id, list(target || ' : ' || (score_micro // 1000000)::varchar || '.'
                        || lpad((score_micro % 1000000)::varchar, 6, '0') order by rank) as recommended
  from recs group by query_id),
known as (
  select query_id, array_to_string(list_sort(list(feature)), ' ') as known_words
  from lfeatures f where modality = 'word'
    and exists (select 1 from vocab v where v.modality = 'word' and v.item = f.feature)
  group by query_id)
select p.query_id, p.raw, w.text, coalesce(k.known_words, '') as known_words,
       list_transform(p.hashtags, lambda h: lower(h)) as hashtags_used,
       coalesce(l.recommended, []::varchar[]) as recommended
from lposts p join words_in_order w on w.query_id = p.query_id
left join known k on k.query_id = p.query_id left join lines l on l.query_id = p.query_id"""


def reference_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "read_search_pages": READ_SEARCH_PAGES_SQL,
        "parse_archive_posts": PARSE_ARCHIVE_POSTS_SQL,
        "split_archive_rejects": SPLIT_ARCHIVE_REJECTS_SQL,
        "dedupe_archive_posts": DEDUPE_ARCHIVE_POSTS_SQL,
        "track_terms_archive": TRACK_TERMS_ARCHIVE_SQL,
        "limit_posts": LIMIT_POSTS_SQL,
        "collection_progress": COLLECTION_PROGRESS_SQL,
        "location_pairs": LOCATION_PAIRS_SQL,
        "word_pairs": WORD_PAIRS_SQL,
        "hashtag_pairs": HASHTAG_PAIRS_SQL,
        "mention_pairs": MENTION_PAIRS_SQL,
        "extract_archive_pairs": EXTRACT_ARCHIVE_PAIRS_SQL,
        "extract_pages_incremental": EXTRACT_ARCHIVE_PAIRS_SQL,
        "write_pair_files": WRITE_PAIR_FILES_SQL,
        "interaction_matrix": INTERACTION_MATRIX_SQL,
        "universe_size": UNIVERSE_SIZE_SQL,
        "item_marginals": ITEM_MARGINALS_SQL,
        "row_lengths": ROW_LENGTHS_SQL,
        "downsample_interactions": DOWNSAMPLE_INTERACTIONS_SQL,
        "cooccurrence": COOCCURRENCE_SQL,
        "cross_occurrence": CROSS_OCCURRENCE_SQL,
        "llr_scores": LLR_SCORES_SQL,
        "top_indicators": TOP_INDICATORS_SQL,
        "train_from_archive": TRAIN_FROM_ARCHIVE_SQL,
        "model_save_load": MODEL_SAVE_LOAD_SQL,
        "train_with_location": TRAIN_WITH_LOCATION_SQL,
        "train_keep_sentinel": TRAIN_KEEP_SENTINEL_SQL,
        "train_per_poster": TRAIN_PER_POSTER_SQL,
        "model_metadata": MODEL_METADATA_SQL,
        "build_vocabulary": BUILD_VOCABULARY_SQL,
        "indexed_indicators": INDEXED_INDICATORS_SQL,
        "decode_items": DECODE_ITEMS_SQL,
        "recommend_archive_posts": RECOMMEND_ARCHIVE_POSTS_SQL,
        "recommend_with_location": RECOMMEND_WITH_LOCATION_SQL,
        "recommend_query_texts": RECOMMEND_QUERY_TEXTS_SQL,
        "parse_pair_lines": PARSE_PAIR_LINES_SQL,
        "read_pair_files": READ_PAIR_FILES_SQL,
        "downsample_cap_20": DOWNSAMPLE_CAP_20_SQL,
        "train_from_pair_files": TRAIN_FROM_PAIR_FILES_SQL,
        "recommend_pair_file_rows": RECOMMEND_PAIR_FILE_ROWS_SQL,
        "split_live_rejects": SPLIT_LIVE_REJECTS_SQL,
        "parse_live_posts": PARSE_LIVE_POSTS_SQL,
        "live_features": LIVE_FEATURES_SQL,
        "live_features_archive_profile": LIVE_FEATURES_ARCHIVE_PROFILE_SQL,
        "extract_live_interactions": EXTRACT_LIVE_INTERACTIONS_SQL,
        "recommend_live_posts": RECOMMEND_LIVE_POSTS_SQL,
        "recommend_keep_used": RECOMMEND_KEEP_USED_SQL,
        "recommend_live_archive_profile": RECOMMEND_LIVE_ARCHIVE_PROFILE_SQL,
        "score_modality": SCORE_MODALITY_SQL,
        "combine_scores": COMBINE_SCORES_SQL,
        "exclude_used": EXCLUDE_USED_SQL,
        "encode_features": ENCODE_FEATURES_SQL,
        "known_words": KNOWN_WORDS_SQL,
        "render_reports": RENDER_REPORTS_SQL,
    }
