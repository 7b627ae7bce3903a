-- uses: sales_headers, sales_lines, sales_calendar
SELECT theyear, quarter, numbers[3] AS month, dateid, locationid, ordernumber, rownum, itemid, qty, price, amount
FROM sales_lines JOIN sales_headers USING (ordernumber) JOIN sales_calendar USING (dateid)
