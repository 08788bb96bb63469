"""Small made-up web pages whose blocks are labelled, to train the main-text classifier.

An element with ``data-main`` holds main text; every other block does not.
"""

PAGES = [
    """<body><header class="site"><a href="/">Hill Walkers</a><p>A club for all seasons</p></header>
    <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">Routes and maps</a></li><li><a href="/c">Join</a></li></ul></nav>
    <div class="ad">Boots at half price this week only in our shop near you.</div>
    <article><h1 data-main>Over the ridge</h1><p data-main>We left the village before sunrise and followed the stream up to the
    old mill, where the path turns north and climbs through a beech wood.</p><p data-main>Rain.</p>
    <p data-main>By noon the <a href="/fog">fog</a> had lifted and the whole valley lay below us.</p>
    <ul><li data-main>Distance: twelve miles</li><li data-main>Climb: 600 m</li></ul>
    <aside class="related"><a href="/x">More walks in the north</a></aside></article>
    <footer><p>Copyright Hill Walkers. All rights reserved by the club and its members.</p><a href="/p">Privacy</a></footer></body>""",
    """<body><div id="top-menu"><a href="/1">News</a> <a href="/2">Sport</a> <a href="/3">Weather</a></div>
    <div class="cookie-notice"><p>We use cookies to make this site work and to count how many people read it.</p><button>Accept</button></div>
    <div class="content"><h1 data-main>Bridge opens early</h1><p data-main>The new bridge over the river opened two weeks before the
    planned date, the council said on Monday morning.</p><p data-main>Buses will use it from Friday.</p></div>
    <div class="sidebar"><h3>Most read</h3><p><a href="/q">Storm closes the harbour for a third day</a></p><p>Sign up for our daily letter with all the news.</p></div>
    <section id="comments"><h2>3 comments</h2><p>About time, I have waited for this bridge for ten years and more.</p><p>Great news!</p></section>
    <div class="footer">Printed in the valley since 1921. Call the desk for corrections.</div></body>""",
    """<body><p><a href="/">Start</a> | <a href="/all">All letters</a> | <a href="/me">About me</a></p>
    <h1 data-main>A letter from the coast</h1><p data-main>The sea was calm for the first time in a month, so we took the small boat out and rowed
    as far as the lighthouse, which nobody has lived in since the war.</p><p data-main>My brother fished while I read to him from the paper.</p>
    <p data-main>In the evening we cooked what he had caught, and it was hardly enough for the cat.</p>
    <p><a href="/next">Next letter</a> <a href="/last">Previous letter</a></p></body>""",
    """<body><main><h2 data-main>How to prune an apple tree</h2><form><label>Search this guide</label><input><button>Go</button></form>
    <p data-main>Wait for a dry day in late winter. Cut dead wood first, then branches that cross.</p><blockquote data-main>Less is more.</blockquote>
    <div class="share"><a href="/s">Share</a> <a href="/m">Mail</a></div><div class="promo">Win a garden shed: enter our prize draw before the end of May.</div>
    <p data-main>Stand back often and look at the whole tree before the next cut.</p></main>
    <div role="complementary"><p>Our gardeners answer questions every Thursday between nine and noon.</p></div></body>""",
    """<body><div class="page"><div class="advert"><p>Fly south this winter from only a few coins a day, terms apply to all fares.</p></div>
    <p data-main>The committee met in the small hall. Seven members came and two sent their excuses, as they had done in spring.</p>
    <p data-main>The accounts were read and agreed without a vote after a short talk about the roof.</p><p data-main>Tea followed.</p></div>
    <ul><li><a href="/m1">Minutes of March</a></li><li><a href="/m2">Minutes of April</a></li><li><a href="/m3">Minutes of May</a></li></ul></body>""",
]
