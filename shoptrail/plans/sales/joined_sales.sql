-- Every order line beside each of its headers and their calendar rows.
-- uses: sales_headers, sales_lines, sales_calendar
SELECT ordernumber, locationid, theyear, quarter, itemid, qty, amount
FROM sales_lines JOIN sales_headers USING (ordernumber) JOIN sales_calendar USING (dateid)
