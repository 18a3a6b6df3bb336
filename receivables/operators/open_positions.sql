-- uses: ledger_positions
SELECT * FROM ledger_positions WHERE in_force AND deciding_balance > 0
