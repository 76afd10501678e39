-- uses: run_stamp
SELECT * FROM result_pages, run_stamp
