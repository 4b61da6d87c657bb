SELECT distributor, sale_date, sum(exact_quantity)::DOUBLE AS quantity, sum(exact_amount)::DOUBLE AS amount,
    coalesce(sum(exact_quantity) > 0 OR sum(exact_amount) > 0, false) AS active
FROM named_sales
GROUP BY distributor, sale_date
