-- Centres every measure on its partner's mean, and solves the normal equations by Cramer's rule.
-- Measures are multiplied by the partner's number of cells so that centring is exact.
WITH centred AS (
    SELECT count(*) OVER partner AS n,
           (n * closes_in_month - sum(closes_in_month) OVER partner) / n AS a,
           (n * cancelled_closes - sum(cancelled_closes) OVER partner) / n AS b,
           (n * total_aum_closing_gbp::HUGEINT - sum(total_aum_closing_gbp) OVER partner)
               / n / 1e6 AS c,
           (n * total_tickets - sum(total_tickets) OVER partner) / n AS y
    FROM ticket_volume_vs_closes
    WHERE partner_id IS NOT NULL AND ticket_month < TIMESTAMP '2026-01-01'
    WINDOW partner AS (PARTITION BY partner_id)
),
solved AS (
    SELECT count(*) AS observations,
           sum(a * a) AS aa, sum(a * b) AS ab, sum(a * c) AS ac, sum(a * y) AS ya,
           sum(b * b) AS bb, sum(b * c) AS bc, sum(b * y) AS yb, sum(c * c) AS cc, sum(c * y) AS yc,
           bb * cc - bc * bc AS m_aa, ac * bc - ab * cc AS m_ab, ab * bc - ac * bb AS m_ac,
           aa * cc - ac * ac AS m_bb, ab * ac - aa * bc AS m_bc, aa * bb - ab * ab AS m_cc,
           aa * m_aa + ab * m_ab + ac * m_ac AS determinant
    FROM centred
)
SELECT unnest(['closes', 'cancellations', 'capital_millions']) AS term,
       unnest([m_aa * ya + m_ab * yb + m_ac * yc,
               m_ab * ya + m_bb * yb + m_bc * yc,
               m_ac * ya + m_bc * yb + m_cc * yc])
           / if(determinant > 1e-12 * aa * bb * cc, determinant, NULL) AS coefficient,
       observations
FROM solved
