-- uses: ledger_positions
SELECT * REPLACE (CAST(round(open_balance, 2) AS DECIMAL(19,2)) AS open_balance, CAST(round(c_open_balance, 2) AS DECIMAL(19,2)) AS c_open_balance)
FROM ledger_positions WHERE in_force AND round(deciding_balance, 2) > 0
