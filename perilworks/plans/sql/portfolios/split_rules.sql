-- The rules of each base portfolio, in the order in which they are applied.
WITH bases AS (
    SELECT unnest(['USEQ', 'USFF', 'USOW', 'USWF', 'USHU_Leak', 'USHU_Full', 'USIF_Full',
                   'USFL_Other', 'USIF_Other']) AS base, unnest(range(1, 10)) AS n
)
SELECT base, rule, rule_order, base || '_' || rule AS portname
FROM bases
JOIN (VALUES (1, 'Lender_P', 2, 9), (2, 'CB', 8, 9), (3, 'HIP1', 2, 5), (4, 'HIP2_50', 2, 5),
             (5, 'HIP2_75', 2, 5), (6, 'Manufactured', 1, 9), (7, 'Renters', 1, 9),
             (8, 'Condo', 1, 5), (9, 'CHFS', 1, 5), (10, 'Other', 1, 9),
             (11, 'Clay_Mortgage', 1, 9), (12, 'Clay_Homes', 1, 9))
     r(rule_order, rule, first_base, last_base) ON n BETWEEN first_base AND last_base
