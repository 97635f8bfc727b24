-- One queued personalised message per member of every launchable draft campaign; ids hash (campaign, customer).
WITH completed AS (
  SELECT DISTINCT id, customer_id, amount, ordered_at FROM shop_orders
  WHERE status = 'completed' AND customer_id IS NOT NULL
),
agg AS (
  SELECT customer_id, count(*) AS n, sum(CAST(amount * 100 AS HUGEINT)) AS cents,
         min(ordered_at) AS first_at, max(ordered_at) AS last_at
  FROM completed GROUP BY customer_id
),
m AS (
  SELECT c.*, coalesce(a.n, 0)::BIGINT AS total_orders, coalesce(a.cents, 0) AS spend_cents,
         coalesce(a.first_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS first_order_date,
         coalesce(a.last_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_order_date
  FROM customers c LEFT JOIN agg a ON a.customer_id = c.id
),
parsed AS (
  SELECT id AS segment_id, rules,
         coalesce(json_valid(rules) AND json_type(rules) = 'OBJECT'
                  AND json_type(rules, '$.conditions') = 'ARRAY', false) AS ok
  FROM segments
),
conds AS (
  SELECT p.segment_id, i AS idx, json_extract(p.rules, '$.conditions[' || i || ']') AS c
  FROM parsed p, range(CAST(CASE WHEN p.ok THEN json_array_length(p.rules, '$.conditions') ELSE 0 END AS BIGINT)) t(i)
),
parts AS (
  SELECT segment_id, idx, c,
         CASE WHEN json_type(c) = 'OBJECT' AND json_type(c, '$.field') = 'VARCHAR' THEN json_extract_string(c, '$.field') END AS f,
         CASE WHEN json_type(c) = 'OBJECT' THEN json_extract_string(c, '$.op') END AS o,
         CASE WHEN json_type(c) = 'OBJECT' THEN json_type(c, '$.value') END AS vt,
         CASE WHEN json_type(c) = 'OBJECT' THEN json_extract_string(c, '$.value') END AS vs
  FROM conds
),
reasons AS (
  SELECT segment_id, idx, f, o, vt, vs, c,
    CASE
      WHEN f IS NULL OR f NOT IN ('city', 'channel_preference', 'tags', 'last_order_date', 'first_order_date',
                                  'total_orders', 'total_spend', 'avg_order_value') THEN 'unknown_field'
      WHEN NOT coalesce((f = 'city' AND o IN ('eq', 'in')) OR (f = 'channel_preference' AND o = 'eq')
                OR (f = 'tags' AND o IN ('contains', 'not_contains'))
                OR (f IN ('last_order_date', 'first_order_date', 'total_orders', 'total_spend', 'avg_order_value')
                    AND o IN ('lt', 'gt', 'gte', 'lte', 'eq')), false) THEN 'unsupported_op'
      WHEN f = 'city' AND o = 'in' AND NOT (vt = 'ARRAY' AND json_array_length(c, '$.value') > 0) THEN 'bad_in_list'
      WHEN f IN ('last_order_date', 'first_order_date') AND vt = 'VARCHAR' AND ends_with(vs, '_days_ago')
           AND NOT regexp_full_match(vs, '[+-]?[0-9]+_days_ago') THEN 'bad_relative_date'
    END AS reason
  FROM parts
),
checked AS (
  SELECT p.segment_id,
         CASE WHEN NOT p.ok THEN 'bad_json'
              ELSE (SELECT r.reason FROM reasons r WHERE r.segment_id = p.segment_id AND r.reason IS NOT NULL
                    ORDER BY r.idx LIMIT 1) END AS reason
  FROM parsed p
),
valid AS (
  SELECT s.id AS segment_id, coalesce(json_extract_string(s.rules, '$.operator') = 'OR'
            AND json_type(s.rules, '$.operator') = 'VARCHAR', false) AS is_or
  FROM segments s JOIN checked k ON k.segment_id = s.id WHERE k.reason IS NULL
),
vconds AS (
  SELECT r.segment_id, r.idx, r.f, r.o, r.vt, r.vs,
         CASE WHEN r.f = 'city' AND r.o = 'in' THEN json_extract_string(r.c, '$.value[*]') END AS vlist,
         CASE WHEN r.f IN ('last_order_date', 'first_order_date') THEN
              CASE WHEN r.vt = 'VARCHAR' AND regexp_full_match(r.vs, '[+-]?[0-9]+_days_ago')
                   THEN TIMESTAMPTZ '2027-01-01 00:00:00+00'
                        - to_days(CAST(regexp_extract(r.vs, '([+-]?[0-9]+)_days_ago', 1) AS INTEGER))
                   ELSE TRY_CAST(r.vs AS TIMESTAMPTZ) END END AS vdate,
         CASE WHEN r.f IN ('total_orders', 'total_spend', 'avg_order_value') THEN
              CASE WHEN r.vt = 'NULL' OR trim(r.vs) = '' THEN 0::DECIMAL(38,10)
                   ELSE TRY_CAST(trim(r.vs) AS DECIMAL(38,10)) END END AS vnum
  FROM reasons r JOIN valid v ON v.segment_id = r.segment_id
),
evals AS (
  SELECT q.segment_id, m.id AS customer_id, q.idx,
    coalesce(CASE
      WHEN q.f = 'city' AND q.o = 'eq' THEN m.city = q.vs
      WHEN q.f = 'city' AND q.o = 'in' THEN list_position(q.vlist, m.city) IS NOT NULL
      WHEN q.f = 'channel_preference' THEN m.channel_preference = q.vs
      WHEN q.f = 'tags' AND q.o = 'contains' THEN m.tags IS NOT NULL AND list_position(m.tags, q.vs) IS NOT NULL
      WHEN q.f = 'tags' AND q.o = 'not_contains' THEN m.tags IS NOT NULL AND list_position(m.tags, q.vs) IS NULL
      ELSE (WITH x AS (SELECT
                CASE q.f WHEN 'last_order_date' THEN epoch_us(m.last_order_date)::DECIMAL(38,0)
                         WHEN 'first_order_date' THEN epoch_us(m.first_order_date)::DECIMAL(38,0)
                         WHEN 'total_orders' THEN m.total_orders::DECIMAL(38,10)
                         WHEN 'total_spend' THEN m.spend_cents::DECIMAL(38,10)
                         WHEN 'avg_order_value' THEN CASE WHEN m.total_orders > 0 THEN m.spend_cents::DECIMAL(38,10) ELSE 0 END
                END AS a,
                CASE q.f WHEN 'last_order_date' THEN epoch_us(q.vdate)::DECIMAL(38,0)
                         WHEN 'first_order_date' THEN epoch_us(q.vdate)::DECIMAL(38,0)
                         WHEN 'total_orders' THEN q.vnum
                         WHEN 'total_spend' THEN q.vnum * 100
                         WHEN 'avg_order_value' THEN CASE WHEN m.total_orders > 0 THEN q.vnum * 100 * m.total_orders ELSE q.vnum END
                END AS b)
            SELECT CASE q.o WHEN 'lt' THEN a < b WHEN 'gt' THEN a > b WHEN 'gte' THEN a >= b
                            WHEN 'lte' THEN a <= b WHEN 'eq' THEN a = b END FROM x)
    END, false) AS hit
  FROM vconds q CROSS JOIN m
),
members AS (
  SELECT v.segment_id, m.id AS customer_id
  FROM valid v CROSS JOIN m
  LEFT JOIN (SELECT segment_id, customer_id, bool_or(hit) AS any_hit, bool_and(hit) AS all_hit
             FROM evals GROUP BY segment_id, customer_id) e
         ON e.segment_id = v.segment_id AND e.customer_id = m.id
  WHERE e.segment_id IS NULL OR (CASE WHEN v.is_or THEN e.any_hit ELSE e.all_hit END)
)
, drafts AS (
  SELECT c.* FROM campaigns c JOIN checked k ON k.segment_id = c.segment_id WHERE c.status = 'draft' AND k.reason IS NULL
),
pairs AS (
  SELECT d.id AS campaign_id, mb.customer_id, d.channel, d.message_template, cu.name, cu.email, cu.phone,
         md5(concat_ws('|', length(d.id)::VARCHAR || ':' || d.id, length(mb.customer_id)::VARCHAR || ':' || mb.customer_id)) AS h
  FROM drafts d JOIN members mb ON mb.segment_id = d.segment_id JOIN customers cu ON cu.id = mb.customer_id
)
SELECT campaign_id, customer_id,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS id,
       channel,
       replace(replace(replace(message_template, '{{customer.name}}', coalesce(nullif(name, ''), 'there')),
                       '{{customer.email}}', coalesce(email, '')), '{{customer.phone}}', coalesce(phone, '')) AS message,
       'queued' AS status
FROM pairs
