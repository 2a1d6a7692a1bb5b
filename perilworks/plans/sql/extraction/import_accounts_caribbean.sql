-- uses: peril_accounts
SELECT * EXCLUDE (book) FROM peril_accounts WHERE book = 'caribbean'
