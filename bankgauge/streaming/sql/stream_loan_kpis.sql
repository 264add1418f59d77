-- uses: loan_kpis
SELECT * FROM loan_kpis
