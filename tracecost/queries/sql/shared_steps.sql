-- The steps that the definitions in this folder share. Money is counted in whole picodollars.
-- NaN is told by its text, because DuckDB can answer isnan from Parquet statistics, which omit it.
WITH all_sessions AS (
    SELECT 'sessions' AS source, * FROM agent_sessions
    UNION ALL BY NAME
    SELECT 'arrivals' AS source, * FROM session_arrivals
),
sized_sessions AS (
    SELECT
        *,
        coalesce(len(spans), 0) AS span_count,
        coalesce(list_sum(list_transform(spans, lambda s:
            coalesce(length(s.attributes."gen_ai.input.messages"), 0)
            + coalesce(length(s.attributes."gen_ai.output.messages"), 0)
        )), 0)::BIGINT AS message_chars,
        failure_rate IS NOT NULL AS harness_is_known,
        session_id IS NOT NULL AND run_id IS NOT NULL AND harness_is_known AS is_valid
    FROM all_sessions LEFT JOIN harness_rates USING (harness)
),
sessions AS (SELECT * FROM sized_sessions WHERE source = 'sessions'),
arrivals AS (SELECT * FROM sized_sessions WHERE source = 'arrivals'),

-- Spans and flat rows go through the same steps, told apart by source.
listed_spans AS (
    SELECT * EXCLUDE (spans), unnest(spans) AS span, generate_subscripts(spans, 1) AS place
    FROM all_sessions
),
all_rows AS (
    SELECT
        source, shard, arrival_id, arrived_at, schema_version, session_id AS task_id, run_id,
        harness, benchmark, success, agent_cost, execution_time,
        (place - 1)::INT AS span_index,
        span.span_id AS call_id,
        span.span_id || '_attempt_1' AS attempt_id,
        span.parent_span_id AS parent_span_id,
        span.trace_id AS trace_id,
        span.name AS span_name,
        span.start_time AS start_time,
        span.end_time AS end_time,
        span.status.code AS status_code,
        span.status.message AS status_message,
        span.attributes."gen_ai.request.model" AS model_request,
        span.attributes."gen_ai.response.model" AS model_response,
        coalesce(nullif(model_request, ''), model_response) AS model,
        span.attributes."gen_ai.provider.name" AS provider,
        span.attributes."gen_ai.usage.input_tokens" AS input_tokens,
        span.attributes."gen_ai.usage.output_tokens" AS output_tokens,
        span.attributes."gen_ai.request.max_tokens" AS output_token_limit,
        span.attributes."gen_ai.response.finish_reasons" AS finish_reasons,
        span.attributes."gen_ai.output.messages" AS output_messages,
        coalesce(length(span.attributes."gen_ai.input.messages"), 0) AS input_message_length,
        coalesce(length(output_messages), 0) AS output_message_length,
        coalesce(span.attributes."gen_ai.tool.definitions", '') <> '' AS has_tool_definitions
    FROM listed_spans
    WHERE span IS NOT NULL
    UNION ALL BY NAME
    SELECT 'calls' AS source, * FROM llm_calls
    UNION ALL BY NAME
    SELECT 'attempts' AS source, * FROM call_attempts
),
described_rows AS (
    SELECT
        r.*,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
            AS readable,
        CASE WHEN regexp_full_match(start_time, readable)
            THEN make_timestamp(epoch_us(try_cast(start_time AS TIMESTAMPTZ))) END AS started,
        CASE WHEN regexp_full_match(end_time, readable)
            THEN make_timestamp(epoch_us(try_cast(end_time AS TIMESTAMPTZ))) END AS ended,
        started::DATE AS call_date,
        status_code IS NOT DISTINCT FROM 1 AS ok,
        ok AND is_synthetic_retry IS NOT TRUE AS succeeded,
        CASE WHEN succeeded THEN 'SUCCESS' ELSE 'FAILED' END AS outcome_state,
        CASE WHEN input_tokens::VARCHAR <> 'nan' THEN input_tokens END AS tokens_in,
        CASE WHEN output_tokens::VARCHAR <> 'nan' THEN output_tokens END AS tokens_out,
        coalesce(tokens_in, 0)::HUGEINT AS billed_in,
        coalesce(tokens_out, 0)::HUGEINT AS billed_out,
        billed_in * round(p.input_token_price_per_million * 1e6)::HUGEINT AS input_pico,
        input_pico + billed_out * round(p.output_token_price_per_million * 1e6)::HUGEINT AS pico,
        h.failure_rate AS harness_rate,
        m.failure_rate AS model_rate,
        m.raw_risk,
        CASE WHEN raw_risk IS NOT NULL THEN least(greatest(raw_risk, 0.5), 2) END AS risk,
        CASE WHEN harness_rate * risk IS NOT NULL THEN least(harness_rate * risk, 0.95) END
            AS probability
    FROM all_rows r
    LEFT JOIN model_prices p ON p.model = r.model
    LEFT JOIN harness_rates h ON h.harness = r.harness
    LEFT JOIN (SELECT *, failure_rate / favg(failure_rate) OVER () AS raw_risk FROM model_rates) m
        ON m.model = r.model
),
session_calls AS (SELECT * FROM described_rows WHERE source = 'sessions'),
arrival_calls AS (SELECT * FROM described_rows WHERE source = 'arrivals'),
calls AS (SELECT * FROM described_rows WHERE source = 'calls'),
attempts AS (SELECT * FROM described_rows WHERE source = 'attempts'),
distinct_calls AS (SELECT DISTINCT ON (call_id) * FROM calls),
distinct_attempts AS (SELECT DISTINCT ON (attempt_id) * FROM attempts),
priced_attempts AS (SELECT * FROM attempts WHERE pico IS NOT NULL),
real_starts AS (
    SELECT call_id, min(started) AS real_start FROM attempts WHERE NOT is_synthetic_retry GROUP BY 1
),
revisions AS (
    SELECT
        change_id, model, make_timestamp(epoch_us(effective_from)) AS effective_from,
        round(input_token_price_per_million * 1e6)::HUGEINT AS pico_in,
        round(output_token_price_per_million * 1e6)::HUGEINT AS pico_out
    FROM price_changes
    WHERE pico_in IS NOT NULL AND pico_out IS NOT NULL
),

-- The keyed draws. DuckDB has neither CRC-32 nor XXH64, so both are spelt out from their
-- specifications; XXH64 for ids under 32 bytes. A 64-bit rotation is a shift modulo 2^64 - 1.
id_bytes AS (
    SELECT
        call_id,
        strlen(call_id) AS n,
        list_transform(range(n), lambda i:
            ('0x' || substr(hex(call_id), 2 * i + 1, 2))::INT::UHUGEINT) AS bytes,
        11400714785074694791::UHUGEINT AS p1, 14029467366897019727::UHUGEINT AS p2,
        1609587929392839161::UHUGEINT AS p3, 9650029242287828579::UHUGEINT AS p4,
        2870177450012600261::UHUGEINT AS p5,
        18446744073709551616::UHUGEINT AS wrap, 18446744073709551615::UHUGEINT AS ones
    FROM (SELECT DISTINCT call_id FROM all_rows WHERE call_id IS NOT NULL)
),
xxh_steps AS (
    SELECT
        *,
        list_transform(range(n // 8), lambda i: {
            k: (list_reduce(list_reverse(bytes[8 * i + 1:8 * i + 8]), lambda a, b: (a << 8) + b)
                * p2 % wrap << 31) % ones * p1 % wrap,
            r: 27::UHUGEINT, m: p1, a: p4})
        || list_transform(range(n // 8 * 2, n // 4), lambda i: {
            k: list_reduce(list_reverse(bytes[4 * i + 1:4 * i + 4]), lambda a, b: (a << 8) + b)
                * p1 % wrap,
            r: 23::UHUGEINT, m: p2, a: p3})
        || list_transform(bytes[n // 4 * 4 + 1:], lambda b: {
            k: b * p5 % wrap, r: 11::UHUGEINT, m: p1, a: 0::UHUGEINT}) AS steps
    FROM id_bytes
),
xxh_of_id AS (
    SELECT *, list_reduce(
        list_prepend({k: (p5 + (42 + n)::UHUGEINT) % wrap, r: p1, m: p1, a: p1}, steps),
        lambda h, s: {k: ((xor(h.k, s.k) << s.r) % ones * s.m + s.a) % wrap, r: s.r, m: s.m, a: s.a}
    ).k AS h0
    FROM xxh_steps
    WHERE n < 32
),
xxh_of_seed AS (
    SELECT
        *,
        xor(h0, h0 >> 33) * p2 % wrap AS h1,
        xor(h1, h1 >> 29) * p3 % wrap AS h2,
        (xor(h2, h2 >> 32) + p5 + 4::UHUGEINT) % wrap AS g0,
        ((xor(g0, seed * p1 % wrap) << 23) % ones * p2 + p3) % wrap AS g1
    FROM (SELECT *, unnest([42, 43, 44, 45]::UHUGEINT[]) AS seed FROM xxh_of_id)
),
xxh_signed AS (
    SELECT
        call_id,
        seed,
        xor(g1, g1 >> 33) * p2 % wrap AS g2,
        xor(g2, g2 >> 29) * p3 % wrap AS g3,
        xor(g3, g3 >> 32)::HUGEINT - (g3 >> 63)::HUGEINT * wrap::HUGEINT AS signed
    FROM xxh_of_seed
),
xxh_draws AS (
    SELECT
        call_id,
        max((signed % 1000000 + 1000000) % 1000000) FILTER (seed = 42) / 1e6 AS draw,
        (1000 + max((signed % 4000 + 4000) % 4000) FILTER (seed = 43))::BIGINT AS duration_ms,
        (1000 + max((signed % 9000 + 9000) % 9000) FILTER (seed = 44))::BIGINT AS buffer_ms,
        max((signed % 1000000 + 1000000) % 1000000) FILTER (seed = 45) / 1e6 AS error_draw
    FROM xxh_signed
    GROUP BY call_id
),
crc_messages AS (
    SELECT call_id, purpose, encode('42:' || purpose || ':' || call_id)::BIT AS bits
    FROM (
        SELECT call_id, unnest(['select', 'duration', 'buffer', 'error_type']) AS purpose
        FROM id_bytes
    )
),
crc_fractions AS (
    SELECT call_id, purpose, xor(4294967295, list_reduce(
        list_prepend(4294967295, list_transform(range(bit_length(bits)),
            lambda i: get_bit(bits, xor(i, 7)::INT)::BIGINT)),
        lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384)
    )) / 4294967296 AS u
    FROM crc_messages
),
crc_draws AS (
    SELECT
        call_id,
        max(u) FILTER (purpose = 'select') AS draw,
        1e6 + 4e6 * max(u) FILTER (purpose = 'duration') AS duration_us,
        1e6 + 9e6 * max(u) FILTER (purpose = 'buffer') AS buffer_us,
        max(u) FILTER (purpose = 'error_type') AS error_draw
    FROM crc_fractions
    GROUP BY call_id
),

-- The attempts that the table build makes of the accepted sessions; none if a gate refuses them.
candidate_attempts AS (
    SELECT * REPLACE (false AS is_synthetic_retry) FROM session_calls
    UNION ALL
    SELECT c.* REPLACE (
        true AS is_synthetic_retry, c.call_id || '_attempt_0' AS attempt_id, 2 AS status_code,
        0 AS output_tokens, input_pico AS pico, false AS succeeded, 'FAILED' AS outcome_state,
        started - to_milliseconds(duration_ms + buffer_ms) AS started,
        c.started - to_milliseconds(buffer_ms) AS ended
    )
    FROM session_calls c JOIN xxh_draws d ON d.call_id = c.call_id
    WHERE draw < probability
),
built_attempts AS (
    SELECT * FROM candidate_attempts
    QUALIFY NOT bool_or(
        call_id IS NULL OR probability IS NULL OR pico IS NULL
        OR (is_synthetic_retry AND started IS NULL)
    ) OVER ()
),

daily_costs AS (
    SELECT
        model,
        call_date,
        sum(pico) AS total_pico,
        coalesce(sum(pico) FILTER (is_synthetic_retry), 0) AS retry_pico,
        count(*) FILTER (succeeded) AS successes,
        (sign(total_pico) * ((2 * abs(total_pico) + 1000000 * successes)
            // (2000000 * nullif(successes, 0))))::BIGINT AS micro_per_success
    FROM priced_attempts
    WHERE started IS NOT NULL
    GROUP BY model, call_date
),
daily_baselines AS (
    SELECT
        *,
        count(*) OVER earlier AS days_in_window,
        avg(micro_per_success) OVER earlier AS micro_mean,
        stddev_samp(micro_per_success) OVER earlier AS micro_stddev,
        coalesce(days_in_window >= 3 AND micro_stddev > 0
            AND abs(micro_per_success - micro_mean) > 2 * micro_stddev, false) AS is_anomaly
    FROM daily_costs
    WINDOW earlier AS (
        PARTITION BY model ORDER BY call_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
    )
),
aligned_sessions AS (
    SELECT
        task_id,
        min(call_date) AS session_date,
        max(success) AS session_success,
        count(*) AS total_calls,
        count(*) FILTER (ok) AS successful_calls,
        ((session_success AND bool_and(ok)) OR (NOT session_success AND NOT bool_or(ok))) IS TRUE
            AS fully_aligned
    FROM attempts
    WHERE NOT is_synthetic_retry
    GROUP BY task_id
)
