-- Each distinct page with the elements of its list.
SELECT *, json_extract(if(json_valid(body), body, NULL), '$.Data[*]') AS elements
FROM (SELECT DISTINCT * FROM order_pages)
