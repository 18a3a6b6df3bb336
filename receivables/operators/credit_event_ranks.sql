-- uses: credit_ranked_all
SELECT acctno, doc_no, line, user_doc, doc_date, change_date, change_amount, row_tag, rank_after, rank_on_or_before
FROM credit_ranked_all
